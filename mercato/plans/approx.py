"""Fast approximate answers from mergeable sketches.

The sketches aggregate partially on every task and merge in the final
stage, so a hot key costs one bounded sketch rather than a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import fractional_days
from mercato.plans.orders import person_orders
from mercato.sources.tables import Marketplace


def approx_product_top_seller(m: Marketplace, tracked: int = 10_000) -> DataFrame:
    """Most frequent seller per sold product from a frequent-items sketch.

    ``approx_top_k`` tracks up to ``tracked`` sellers per product, so the
    answer is exact while a product has fewer distinct sellers than that.
    """
    top = m.items.groupBy("product_id").agg(
        F.expr(f"approx_top_k(seller_id, 1, {tracked})").alias("_top")
    )
    return top.select(
        "product_id",
        F.col("_top")[0]["item"].alias("top_seller_id"),
        F.col("_top")[0]["count"].cast("bigint").alias("top_seller_units"),
    )


def approx_distinct_buyers_by_state(m: Marketplace, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct buying persons per state; exact order count."""
    po = person_orders(m)
    return po.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
    )


def approx_delivery_time_quantiles(m: Marketplace, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fractional delivery days per state."""
    po = person_orders(m).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("customer_state").isNotNull()
    )
    days = fractional_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    q = po.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("customer_state", "order_count", F.col("_q")[0].alias("p50_days"),
                    F.col("_q")[1].alias("p90_days"))
