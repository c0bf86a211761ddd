"""Per-seller summary: the seller-side counterpart of the order, customer and
product summaries.

Sales are de-duplicated item rows joined to their order. Sums and distinct
counts are aggregated per seller with partial (map-side) aggregation, so the
seller holding a large share of all items costs one partial row per task.
Delivery and review figures are taken once per (seller, order) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import calendar_days
from mercato.operators.ranking import with_rank_counts
from mercato.plans.orders import order_delivery_metrics
from mercato.plans.products import sales
from mercato.sources.tables import Marketplace

MONEY_SUM = "decimal(22,2)"
PERSON = "customer_unique_id"


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def seller_delivery_delays(m: Marketplace) -> DataFrame:
    """Sellers ranked by the share of their delivered orders that came late, then by mean delay.

    An order counts once for every seller with an item in it. Early orders
    have negative delays. Equal sellers share a rank.
    """
    late = order_delivery_metrics(m).where(F.col("actual_delivery_time_days").isNotNull())
    pairs = m.items.select("order_id", "seller_id").distinct().join(late, "order_id")
    delays = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("delivery_delay_days") > 0).alias("late_orders"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
    ).withColumn("late_share", _ratio(F.col("late_orders"), F.col("delivered_orders")))
    ranked = with_rank_counts(delays.withColumn("_late", F.struct("late_share", "avg_delay_days")), [], "_late")
    return ranked.select("seller_id", "delivered_orders", "late_orders", "late_share", "avg_delay_days",
                         (F.col("_greater") + 1).alias("lateness_rank"))


def seller_summary(m: Marketplace) -> DataFrame:
    """One row per seller: sales, reach, delivery and review figures."""
    rows = sales(m).join(m.customers.select("customer_id", PERSON, "customer_state"), "customer_id", "left")
    ts = F.col("order_purchase_timestamp")
    volume = rows.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_units"),
        F.sum("price").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("freight_value").cast(MONEY_SUM).alias("total_freight_value"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct(PERSON).alias("unique_customers"),
        F.count_distinct("customer_state").alias("customer_states_count"),
        F.to_date(F.min(ts)).alias("first_sale_date"),
        F.to_date(F.max(ts)).alias("last_sale_date"),
    )
    pairs = rows.select(
        "seller_id", "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).distinct()
    delivered = F.col("order_delivered_customer_date")
    delivery = pairs.groupBy("seller_id").agg(
        F.avg(calendar_days(delivered, F.col("order_purchase_timestamp"))).alias("avg_delivery_time"),
        _ratio(F.count_if(F.to_date(delivered) <= F.to_date("order_estimated_delivery_date")),
               F.count(F.lit(1))).alias("on_time_delivery_rate"),
    )
    reviews = pairs.select("seller_id", "order_id").join(
        m.reviews.select("review_id", "order_id", "review_score"), "order_id"
    ).groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score"))
    out = m.sellers.select("seller_id", "seller_state").join(volume, "seller_id", "left") \
        .join(delivery, "seller_id", "left").join(reviews, "seller_id", "left")
    return out.withColumns({
        "total_orders": F.coalesce("total_orders", F.lit(0)),
        "total_units": F.coalesce("total_units", F.lit(0)),
    }).select(
        "seller_id", "seller_state", "total_orders", "total_units", "total_revenue", "total_freight_value",
        "unique_products", "unique_customers", "customer_states_count", "first_sale_date", "last_sale_date",
        "avg_delivery_time", "on_time_delivery_rate", "avg_review_score",
    )


# Reference SQL (DuckDB dialect).

SELLER_SUMMARY_SQL = """
WITH s AS (
  SELECT i.*, o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
    c.customer_unique_id, c.customer_state
  FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
  LEFT JOIN customers c ON c.customer_id = o.customer_id
),
v AS (
  SELECT seller_id, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_units,
    CAST(SUM(price) AS DECIMAL(22,2)) AS total_revenue, CAST(SUM(freight_value) AS DECIMAL(22,2)) AS total_freight_value,
    COUNT(DISTINCT product_id) AS unique_products, COUNT(DISTINCT customer_unique_id) AS unique_customers,
    COUNT(DISTINCT customer_state) AS customer_states_count,
    CAST(MIN(order_purchase_timestamp) AS DATE) AS first_sale_date, CAST(MAX(order_purchase_timestamp) AS DATE) AS last_sale_date
  FROM s GROUP BY 1
),
p AS (SELECT DISTINCT seller_id, order_id, order_purchase_timestamp, order_delivered_customer_date,
        order_estimated_delivery_date FROM s),
d AS (
  SELECT seller_id,
    AVG(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))) AS avg_delivery_time,
    (COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE)))::DOUBLE
      / COUNT(*) AS on_time_delivery_rate
  FROM p GROUP BY 1
),
r AS (SELECT p.seller_id, AVG(r.review_score) AS avg_review_score
      FROM (SELECT DISTINCT seller_id, order_id FROM p) p JOIN order_reviews r ON r.order_id = p.order_id GROUP BY 1)
SELECT x.seller_id, x.seller_state, COALESCE(v.total_orders, 0) AS total_orders, COALESCE(v.total_units, 0) AS total_units,
  v.total_revenue, v.total_freight_value, v.unique_products, v.unique_customers, v.customer_states_count,
  v.first_sale_date, v.last_sale_date, d.avg_delivery_time, d.on_time_delivery_rate, r.avg_review_score
FROM sellers x LEFT JOIN v USING (seller_id) LEFT JOIN d USING (seller_id) LEFT JOIN r USING (seller_id)
"""

SELLER_DELIVERY_DELAYS_SQL = """
WITH d AS (
  SELECT seller_id, DATE_DIFF('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS delay
  FROM (SELECT DISTINCT order_id, seller_id FROM order_items) JOIN shop_orders USING (order_id)
  WHERE order_delivered_customer_date IS NOT NULL),
s AS (SELECT seller_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE delay > 0) AS late, AVG(delay) AS mean FROM d GROUP BY 1)
SELECT seller_id, n, late, late / n, mean, RANK() OVER (ORDER BY late / n DESC, mean DESC) FROM s
"""
