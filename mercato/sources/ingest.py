"""Validated load of the marketplace tables.

Each table is read with its declared schema; rows with a NULL key (or a
review score outside 1..5) are quarantined with a reason; exact repeats
among accepted rows are kept once; clean tables replace earlier output; a
load report counts read, rejected, repeated, written and orphan rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.csv import read_csv
from mercato.sources.tables import MARKETPLACE_TABLES, SCHEMAS, load_table

REQUIRED: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "category_translation": ["product_category_name"],
}

# Parent links whose absence makes a written row an orphan (kept, counted).
PARENTS: dict[str, list[tuple[str, str, str]]] = {
    "shop_orders": [("customer_id", "customers", "customer_id")],
    "order_items": [("order_id", "shop_orders", "order_id"), ("product_id", "products", "product_id")],
    "order_payments": [("order_id", "shop_orders", "order_id")],
    "order_reviews": [("order_id", "shop_orders", "order_id")],
}


def reject_reason(table: str) -> Column:
    """Why a row is rejected, or NULL when it is accepted."""
    reason = None
    checks = [(F.col(c).isNull(), f"null {c}") for c in REQUIRED[table]]
    if table == "order_reviews":
        s = F.col("review_score")
        checks.append((s.isNotNull() & ~s.between(1, 5), "review_score out of range"))
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)) if reason is None else F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def _rows_with_reason(spark: SparkSession, source: str, name: str, file_format: str) -> DataFrame:
    """The rows of a table and ``reject_reason``.

    CSV fields are read as text first, so that one that does not fit its
    column's type is told from an empty one.
    """
    if file_format != "csv":
        return load_table(spark, source, name, file_format).withColumn("reject_reason", reject_reason(name))
    fields = SCHEMAS[name].fields
    texts = T.StructType([T.StructField(f"text_{f.name}", T.StringType()) for f in fields])
    rows = read_csv(spark, os.path.join(source, f"{name}.csv"), texts, keep_empty=False).withColumns(
        {f.name: F.col(f"text_{f.name}").try_cast(f.dataType) for f in fields})
    unfit = [F.when(F.col(f"text_{f.name}").isNotNull() & F.col(f.name).isNull(),
                    F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), F.col(f"text_{f.name}")))
             for f in fields]
    return rows.select(*[f.name for f in fields], F.coalesce(*unfit, reject_reason(name)).alias("reject_reason"))


def ingest_marketplace_tables(spark: SparkSession, source: str, target: str, file_format: str = "parquet") -> DataFrame:
    """Load, validate and write the eight tables from ``source`` (Parquet or CSV) into ``target``.

    Writes ``target/clean/<table>``, ``target/quarantine/<table>`` (with a
    ``reject_reason`` column) and ``target/report``; returns the report. For
    CSV it also counts the characters of all texts written, to be compared
    with the sender's count.
    """
    counts = {}
    for name in MARKETPLACE_TABLES:
        raw = _rows_with_reason(spark, source, name, file_format)
        raw.where(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(target, "quarantine", name))
        accepted = raw.where(F.col("reject_reason").isNull()).drop("reject_reason")
        accepted.distinct().write.mode("overwrite").parquet(os.path.join(target, "clean", name))
        counts[name] = raw.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rows_rejected"),
        )
    clean = {n: spark.read.parquet(os.path.join(target, "clean", n)) for n in MARKETPLACE_TABLES}
    report = None
    for name in MARKETPLACE_TABLES:
        written = clean[name]
        orphan = F.lit(False)
        for col, parent, pcol in PARENTS.get(name, []):
            keys = clean[parent].select(F.col(pcol).alias(f"_p_{col}")).distinct().withColumn(f"_has_{col}", F.lit(True))
            written = written.join(keys, written[col] == keys[f"_p_{col}"], "left")
            orphan = orphan | F.col(f"_has_{col}").isNull()
        texts = [F.coalesce(F.char_length(f.name), F.lit(0)).cast("long")
                 for f in SCHEMAS[name].fields if f.dataType == T.StringType()]
        stats = written.agg(F.count(F.lit(1)).alias("rows_written"), F.count_if(orphan).alias("orphan_rows"),
                            F.coalesce(F.sum(sum(texts, F.lit(0))), F.lit(0)).alias("text_characters"))
        row = counts[name].select(
            F.lit(name).alias("table_name"), "rows_read", "rows_rejected",
            (F.col("rows_read") - F.col("rows_rejected") - stats.select("rows_written").scalar()).alias("rows_repeated"),
            stats.select("rows_written").scalar().alias("rows_written"),
            stats.select("orphan_rows").scalar().alias("orphan_rows"),
            *([stats.select("text_characters").scalar().alias("text_characters")] if file_format == "csv" else []),
        )
        report = row if report is None else report.unionByName(row)
    report.coalesce(1).write.mode("overwrite").parquet(os.path.join(target, "report"))
    return spark.read.parquet(os.path.join(target, "report"))


# Reference SQL (DuckDB dialect) for the load report.

INGEST_MARKETPLACE_TABLES_SQL = """
WITH
c AS (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL),
s AS (SELECT DISTINCT * FROM sellers WHERE seller_id IS NOT NULL),
p AS (SELECT DISTINCT * FROM products WHERE product_id IS NOT NULL),
o AS (SELECT DISTINCT * FROM shop_orders WHERE order_id IS NOT NULL),
i AS (SELECT DISTINCT * FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL),
y AS (SELECT DISTINCT * FROM order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL),
r AS (SELECT DISTINCT * FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL
      AND (review_score IS NULL OR review_score BETWEEN 1 AND 5)),
t AS (SELECT DISTINCT * FROM category_translation WHERE product_category_name IS NOT NULL),
stats AS (
  SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS rows_read,
    (SELECT COUNT(*) FROM customers WHERE customer_id IS NULL) AS rows_rejected, (SELECT COUNT(*) FROM c) AS rows_written, 0 AS orphan_rows
  UNION ALL SELECT 'sellers', (SELECT COUNT(*) FROM sellers), (SELECT COUNT(*) FROM sellers WHERE seller_id IS NULL), (SELECT COUNT(*) FROM s), 0
  UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM products WHERE product_id IS NULL), (SELECT COUNT(*) FROM p), 0
  UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM shop_orders WHERE order_id IS NULL), (SELECT COUNT(*) FROM o),
    (SELECT COUNT(*) FROM o WHERE customer_id NOT IN (SELECT customer_id FROM c) OR customer_id IS NULL)
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items),
    (SELECT COUNT(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL), (SELECT COUNT(*) FROM i),
    (SELECT COUNT(*) FROM i WHERE order_id NOT IN (SELECT order_id FROM o) OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM p))
  UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments),
    (SELECT COUNT(*) FROM order_payments WHERE order_id IS NULL OR payment_sequential IS NULL), (SELECT COUNT(*) FROM y),
    (SELECT COUNT(*) FROM y WHERE order_id NOT IN (SELECT order_id FROM o))
  UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews),
    (SELECT COUNT(*) FROM order_reviews WHERE review_id IS NULL OR order_id IS NULL OR NOT (review_score IS NULL OR review_score BETWEEN 1 AND 5)),
    (SELECT COUNT(*) FROM r), (SELECT COUNT(*) FROM r WHERE order_id NOT IN (SELECT order_id FROM o))
  UNION ALL SELECT 'category_translation', (SELECT COUNT(*) FROM category_translation),
    (SELECT COUNT(*) FROM category_translation WHERE product_category_name IS NULL), (SELECT COUNT(*) FROM t), 0
)
SELECT table_name, rows_read, rows_rejected, rows_read - rows_rejected - rows_written AS rows_repeated, rows_written,
  CAST(orphan_rows AS BIGINT) AS orphan_rows
FROM stats
"""
