"""Declared schemas and loading of the marketplace tables.

Every table is read with an explicit schema so a malformed file fails at
the scan instead of silently changing types. Reads are lazy: Catalyst
prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.sources.csv import read_csv

_S, _I, _L, _TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", _S), ("customer_unique_id", _S), ("customer_zip_code_prefix", _I),
        ("customer_city", _S), ("customer_state", _S),
    ),
    "sellers": _schema(
        ("seller_id", _S), ("seller_zip_code_prefix", _I), ("seller_city", _S), ("seller_state", _S),
    ),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_weight_g", _I),
        ("product_length_cm", _I), ("product_height_cm", _I), ("product_width_cm", _I),
        ("product_photos_qty", _I),
    ),
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _TS), ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS), ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _TS), ("price", _MONEY), ("freight_value", _MONEY),
    ),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_title", _S), ("review_comment_message", _S),
        ("review_creation_date", _TS), ("review_answer_timestamp", _TS),
    ),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S),
    ),
    "store_pages": _schema(
        ("page_id", _L), ("url", _S), ("fetched_at", _TS), ("http_status", _I), ("html", _S),
    ),
}

# Key columns of each table.
KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "category_translation": ["product_category_name"],
    "store_pages": ["page_id"],
}

MARKETPLACE_TABLES = [
    "customers", "sellers", "products", "shop_orders", "order_items",
    "order_payments", "order_reviews", "category_translation",
]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def load_table(spark: SparkSession, base: str, name: str, file_format: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema.

    With ``file_format="csv"`` it comes from ``<base>/<name>.csv``, with a
    header; empty fields are null.
    """
    if file_format == "csv":
        return read_csv(spark, os.path.join(base, f"{name}.csv"), SCHEMAS[name], keep_empty=False)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def drop_copies(df: DataFrame, cluster_by: str) -> DataFrame:
    """Count rows that are equal in every column once; rows that share a key but differ all stay.

    The rows are hash-partitioned on ``cluster_by`` so the de-duplication and
    every later join or aggregation on that column share one shuffle instead
    of paying for two.
    """
    return df.repartition(cluster_by).dropDuplicates()


@dataclass
class Marketplace:
    """The marketplace tables of one data set, loaded lazily.

    Tables come from ``frames`` when given there, else from Parquet under
    ``base``. ``items`` and ``payments`` already have exact repeats removed;
    the stored tables stay reachable through :meth:`raw`.
    """

    spark: SparkSession
    base: str
    frames: dict[str, DataFrame] | None = None
    memo: dict = field(default_factory=dict)

    def shared(self, name: str, build):
        """A derived DataFrame built once per Marketplace and reused by every block."""
        if name not in self.memo:
            self.memo[name] = build()
        return self.memo[name]

    def materialized(self, derived: dict | None = None) -> Marketplace:
        """A copy whose de-duplicated items and payments, and the ``derived``
        frames (name -> builder of a Marketplace), are written once to the
        shared checkpoint folder.

        Jobs with many blocks over the same inputs (the summaries) then read
        the stored copies instead of re-scanning, re-joining and
        re-de-duplicating the largest tables once per block. The stored
        copies keep their hash partitioning on ``order_id``: order-level
        rollups add no shuffle, and no key that may be hot (a product, a
        seller) decides a partition.
        """
        from mercato.session import reliable_checkpoint

        m = Marketplace(self.spark, self.base, self.frames)
        m.__dict__["items"] = reliable_checkpoint(self.items)
        m.__dict__["payments"] = reliable_checkpoint(self.payments)
        for name, build in (derived or {}).items():
            m.memo[name] = reliable_checkpoint(build(m).repartition("order_id"))
        return m

    def raw(self, name: str) -> DataFrame:
        if self.frames is not None and name in self.frames:
            return self.frames[name]
        return load_table(self.spark, self.base, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.raw("customers")

    @cached_property
    def sellers(self) -> DataFrame:
        return self.raw("sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.raw("products")

    @cached_property
    def orders(self) -> DataFrame:
        return self.raw("shop_orders")

    @cached_property
    def items(self) -> DataFrame:
        return drop_copies(self.raw("order_items"), "order_id")

    @cached_property
    def payments(self) -> DataFrame:
        return drop_copies(self.raw("order_payments"), "order_id")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.raw("order_reviews")

    @cached_property
    def translation(self) -> DataFrame:
        return self.raw("category_translation")

    @cached_property
    def pages(self) -> DataFrame:
        return self.raw("store_pages")


def load_marketplace(spark: SparkSession, base: str, file_format: str = "parquet") -> Marketplace:
    """All marketplace tables found under ``base``, as Parquet or CSV."""
    if file_format == "csv":
        return from_frames(spark, {name: load_table(spark, base, name, file_format) for name in MARKETPLACE_TABLES})
    return Marketplace(spark, base)


def from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Marketplace:
    """A Marketplace over DataFrames already in hand, keyed by table name."""
    return Marketplace(spark, "", dict(frames))
