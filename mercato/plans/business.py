"""Twelve business questions over the marketplace tables.

Each function takes a :class:`~mercato.sources.tables.Marketplace` and
returns a lazy DataFrame. Child tables are aggregated to the grain of the
join key before they are joined, so one-to-many children never multiply
each other's rows. Top-k results use ``orderBy().limit()``, which Spark runs
as a distributed ``TakeOrderedAndProject``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import elapsed_days
from mercato.sources.tables import Marketplace

MONEY_SUM = "decimal(22,2)"


def order_statuses(m: Marketplace) -> DataFrame:
    """Distinct order statuses, compared exactly; NULL forms one row."""
    return m.orders.select("order_status").distinct()


def latest_delivered_customers(m: Marketplace, status: str = "delivered", n: int = 5) -> DataFrame:
    """Customers of the ``n`` most recent orders with ``status``.

    Newest purchase first, ties by ``order_id``; orders whose customer is
    missing are left out.
    """
    orders = m.orders.where(F.col("order_status") == F.lit(status)).select(
        "order_id", "order_purchase_timestamp", "customer_id"
    )
    joined = orders.join(
        m.customers.select("customer_id", "customer_unique_id", "customer_city"), "customer_id"
    )
    return (
        joined.orderBy(F.col("order_purchase_timestamp").desc(), F.col("order_id").asc())
        .limit(n)
        .select("order_id", "order_purchase_timestamp", "customer_id", "customer_unique_id", "customer_city")
    )


def latest_customers_city_flag(
    m: Marketplace, status: str = "delivered", n: int = 5, city: str = "São Paulo"
) -> DataFrame:
    """:func:`latest_delivered_customers` plus ``is_sp``: 1 on an exact city match, else 0."""
    base = latest_delivered_customers(m, status, n)
    flag = F.when(F.col("customer_city") == F.lit(city), 1).otherwise(0).cast("int")
    return base.withColumn("is_sp", flag)


def order_item_categories(m: Marketplace) -> DataFrame:
    """The product category of every distinct order item whose product is known."""
    return m.items.select("order_id", "order_item_id", "product_id").join(
        m.products.select("product_id", "product_category_name"), "product_id"
    ).select("order_id", "order_item_id", "product_id", "product_category_name")


def order_payment_totals(m: Marketplace) -> DataFrame:
    """One row per paid order: ``paid`` = sum of its payments, ``payment_rows``."""
    return m.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), F.count(F.lit(1)).alias("payment_rows")
    )


def period_revenue(
    m: Marketplace,
    start: dt.datetime = dt.datetime(2018, 1, 1),
    end: dt.datetime = dt.datetime(2019, 1, 1),
) -> DataFrame:
    """Payments of orders purchased in the half-open period ``[start, end)``.

    The range filter is a plain comparison on the raw timestamp column, so it
    reaches the Parquet scan as a pushed filter.
    """
    ts = F.col("order_purchase_timestamp")
    orders = m.orders.where((ts >= F.lit(start)) & (ts < F.lit(end))).select("order_id")
    paid = order_payment_totals(m).join(orders, "order_id")
    return paid.agg(
        F.sum("paid").cast(MONEY_SUM).alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("payment_rows"), F.lit(0)).cast("bigint").alias("payment_count"),
    )


def customer_sales(m: Marketplace, n: int = 1000) -> DataFrame:
    """Top ``n`` persons by total payments, with the mean per paid order."""
    paid = order_payment_totals(m)
    orders = m.orders.select("order_id", "customer_id", "order_purchase_timestamp")
    joined = orders.join(paid, "order_id").join(
        m.customers.select("customer_id", "customer_unique_id"), "customer_id"
    )
    per_person = joined.groupBy("customer_unique_id").agg(
        F.sum("paid").alias("total"),
        F.count(F.lit(1)).alias("paid_orders"),
        F.min("order_purchase_timestamp").alias("first_ts"),
    )
    return (
        per_person.select(
            "customer_unique_id",
            F.round("total", 2).cast(MONEY_SUM).alias("total_sales"),
            F.round(F.col("total") / F.col("paid_orders"), 2).cast(MONEY_SUM).alias("average_order_sales"),
            F.to_date("first_ts").alias("first_order_date"),
        )
        .orderBy(F.col("total_sales").desc(), F.col("customer_unique_id").asc())
        .limit(n)
    )


def top_sellers(m: Marketplace, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the largest price + freight over their items.

    Items are summed per seller before the join, so the join sees one row
    per seller; the hot seller is reduced by partial aggregation map-side.
    """
    per_seller = m.items.groupBy("seller_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("total_revenue")
    )
    return (
        per_seller.join(m.sellers.select("seller_id"), "seller_id")
        .orderBy(F.col("total_revenue").desc(), F.col("seller_id").asc())
        .limit(n)
        .select("seller_id", "total_revenue")
    )


def payment_mix_by_category(m: Marketplace) -> DataFrame:
    """Distinct orders per (category, payment type) and the preferred type per category."""
    cats = (
        m.items.select("order_id", "product_id")
        .join(m.products.select("product_id", "product_category_name"), "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )
    types = m.payments.select("order_id", "payment_type").distinct()
    counts = cats.join(types, "order_id").groupBy("product_category_name", "payment_type").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    # The counted table has one row per (category, type), so this window is small.
    best = F.max("order_count").over(Window.partitionBy("product_category_name"))
    return counts.withColumn("is_preferred", F.col("order_count") == best)


def cities_above_average(m: Marketplace, level: str = "city") -> DataFrame:
    """Cities whose order count exceeds the mean orders per ``customer_id``.

    The mean is one global value, expressed as a scalar subquery that Spark
    evaluates once and compares on every city row. With ``level='customer'``
    the city's own mean orders per customer is compared instead of its total.
    """
    joined = m.orders.select("order_id", "customer_id").join(
        m.customers.select("customer_id", "customer_state", "customer_city"), "customer_id"
    )
    mean = joined.agg(
        (F.count_distinct("order_id") / F.count_distinct("customer_id")).alias("mean")
    )
    per_city = (
        joined.where(F.col("customer_city").isNotNull())
        .groupBy("customer_state", "customer_city")
        .agg(F.count_distinct("order_id").alias("order_count"),
             F.count_distinct("customer_id").alias("_customers"))
    )
    measure = F.col("order_count") if level == "city" else F.col("order_count") / F.col("_customers")
    return per_city.where(measure > mean.scalar()).drop("_customers")


def spend_segment(total: str = "total_spent"):
    c = F.col(total)
    return (
        F.when(c >= 1000, "High Value")
        .when(c >= 500, "Medium Value")
        .when(c >= 100, "Low Value")
        .otherwise("Very Low Value")
    )


def spend_segments(m: Marketplace, key: str = "customer_id") -> DataFrame:
    """Total payments per ``key`` with a fixed-threshold value segment."""
    orders = m.orders.select("order_id", "customer_id")
    if key != "customer_id":
        orders = orders.join(m.customers.select("customer_id", key), "customer_id")
    per_key = orders.join(order_payment_totals(m), "order_id").groupBy(key).agg(
        F.sum("paid").cast(MONEY_SUM).alias("total_spent")
    )
    return per_key.select(key, "total_spent", spend_segment().alias("customer_segment"))


def order_span(m: Marketplace, key: str = "customer_id", per_customer: bool = False) -> DataFrame:
    """Per order: first and last purchase of its customer and whole days between.

    ``key`` names the customer (``customer_id`` or ``customer_unique_id``).
    ``avg_days_between_orders`` is the mean over all output rows (frequent
    buyers weigh more), computed once as a global scalar subquery; with
    ``per_customer`` it is the mean over customers instead.
    """
    orders = m.orders.select("order_id", "customer_id", "order_purchase_timestamp")
    keep = ["order_id", "customer_id"]
    if key != "customer_id":
        orders = orders.join(m.customers.select("customer_id", key), "customer_id")
        keep.append(key)
    span = orders.groupBy(key).agg(
        F.min("order_purchase_timestamp").alias("first_order"),
        F.max("order_purchase_timestamp").alias("last_order"),
    ).withColumn("days_between_orders", elapsed_days(F.col("last_order"), F.col("first_order")))
    rows = orders.select(*keep).join(span, key)
    mean = (span if per_customer else rows).agg(F.avg("days_between_orders").cast("double"))
    return rows.select(
        *keep, "first_order", "last_order", "days_between_orders",
        mean.scalar().alias("avg_days_between_orders"),
    )


def first_category(m: Marketplace, status: str = "delivered", n: int = 5) -> DataFrame:
    """:func:`latest_delivered_customers` plus each person's first purchased category.

    Only the persons of the ``n`` latest orders are looked up: the small
    result is joined first, so the item scan is reduced to their orders.
    """
    latest = latest_delivered_customers(m, status, n)
    persons = latest.select("customer_unique_id").distinct()
    ids = m.customers.select("customer_id", "customer_unique_id").join(
        F.broadcast(persons), "customer_unique_id"
    )
    orders = m.orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        F.broadcast(ids), "customer_id"
    )
    items = (
        m.items.select("order_id", "order_item_id", "product_id")
        .join(orders, "order_id")
        .join(m.products.select("product_id", "product_category_name"), "product_id")
    )
    first = items.groupBy("customer_unique_id").agg(
        F.min_by(
            "product_category_name",
            F.struct("order_purchase_timestamp", "order_id", "order_item_id"),
        ).alias("first_category")
    )
    return latest.join(first, "customer_unique_id", "left").select(
        "order_id", "order_purchase_timestamp", "customer_id", "customer_unique_id",
        "customer_city", "first_category",
    )


# Reference SQL (DuckDB dialect) stating what each query returns, over views
# named after the tables.

ORDER_STATUSES_SQL = "SELECT DISTINCT order_status FROM shop_orders"

LATEST_DELIVERED_CUSTOMERS_SQL = """
SELECT o.order_id, o.order_purchase_timestamp, o.customer_id, c.customer_unique_id, c.customer_city
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
ORDER BY o.order_purchase_timestamp DESC, o.order_id ASC
LIMIT 5
"""

LATEST_CUSTOMERS_CITY_FLAG_SQL = f"""
SELECT *, CAST(CASE WHEN customer_city = 'São Paulo' THEN 1 ELSE 0 END AS INTEGER) AS is_sp
FROM ({LATEST_DELIVERED_CUSTOMERS_SQL}) t
"""

ORDER_ITEM_CATEGORIES_SQL = """
SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, p.product_category_name
FROM order_items i JOIN products p ON i.product_id = p.product_id
"""

PERIOD_REVENUE_SQL = """
WITH pay AS (SELECT DISTINCT * FROM order_payments)
SELECT CAST(SUM(p.payment_value) AS DECIMAL(22,2)) AS total_revenue,
       COUNT(DISTINCT p.order_id) AS order_count,
       COUNT(p.order_id) AS payment_count
FROM shop_orders o JOIN pay p ON o.order_id = p.order_id
WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-01-01 00:00:00'
  AND o.order_purchase_timestamp < TIMESTAMP '2019-01-01 00:00:00'
"""

CUSTOMER_SALES_SQL = """
WITH pay AS (SELECT DISTINCT * FROM order_payments),
per AS (
  SELECT c.customer_unique_id, SUM(p.payment_value) AS total,
         COUNT(DISTINCT o.order_id) AS paid_orders,
         MIN(o.order_purchase_timestamp) AS first_ts
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN pay p ON p.order_id = o.order_id
  GROUP BY c.customer_unique_id
)
SELECT customer_unique_id,
       CAST(ROUND(total, 2) AS DECIMAL(22,2)) AS total_sales,
       CAST(CAST((CAST(total * 100 AS HUGEINT) * 2 + paid_orders) // (2 * paid_orders) AS DOUBLE) / 100 AS DECIMAL(22,2)) AS average_order_sales,
       CAST(first_ts AS DATE) AS first_order_date
FROM per
ORDER BY total_sales DESC, customer_unique_id ASC
LIMIT 1000
"""

TOP_SELLERS_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_items)
SELECT i.seller_id, CAST(SUM(i.price + i.freight_value) AS DECIMAL(23,2)) AS total_revenue
FROM it i JOIN sellers s ON i.seller_id = s.seller_id
GROUP BY i.seller_id
ORDER BY total_revenue DESC, i.seller_id ASC
LIMIT 10
"""

PAYMENT_MIX_BY_CATEGORY_SQL = """
WITH cats AS (
  SELECT DISTINCT i.order_id, p.product_category_name
  FROM order_items i JOIN products p ON i.product_id = p.product_id
), types AS (SELECT DISTINCT order_id, payment_type FROM order_payments),
counts AS (
  SELECT c.product_category_name, t.payment_type, COUNT(DISTINCT c.order_id) AS order_count
  FROM cats c JOIN types t ON c.order_id = t.order_id
  GROUP BY 1, 2
)
SELECT product_category_name, payment_type, order_count,
       order_count = MAX(order_count) OVER (PARTITION BY product_category_name) AS is_preferred
FROM counts
"""

CITIES_ABOVE_AVERAGE_SQL = """
WITH j AS (
  SELECT o.order_id, o.customer_id, c.customer_state, c.customer_city
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
), mean AS (SELECT COUNT(DISTINCT order_id) / COUNT(DISTINCT customer_id) AS m FROM j)
SELECT customer_state, customer_city, COUNT(DISTINCT order_id) AS order_count
FROM j WHERE customer_city IS NOT NULL
GROUP BY 1, 2
HAVING COUNT(DISTINCT order_id) > (SELECT m FROM mean)
"""

SPEND_SEGMENTS_SQL = """
WITH pay AS (SELECT DISTINCT * FROM order_payments),
t AS (
  SELECT o.customer_id, CAST(SUM(p.payment_value) AS DECIMAL(22,2)) AS total_spent
  FROM shop_orders o JOIN pay p ON o.order_id = p.order_id
  GROUP BY o.customer_id
)
SELECT customer_id, total_spent,
  CASE WHEN total_spent >= 1000 THEN 'High Value' WHEN total_spent >= 500 THEN 'Medium Value'
       WHEN total_spent >= 100 THEN 'Low Value' ELSE 'Very Low Value' END AS customer_segment
FROM t
"""

ORDER_SPAN_SQL = """
WITH s AS (
  SELECT order_id, customer_id,
    MIN(order_purchase_timestamp) OVER (PARTITION BY customer_id) AS first_order,
    MAX(order_purchase_timestamp) OVER (PARTITION BY customer_id) AS last_order
  FROM shop_orders
), d AS (
  SELECT *, CAST(TRUNC((EPOCH(last_order) - EPOCH(first_order)) / 86400) AS BIGINT) AS days_between_orders
  FROM s
)
SELECT *, CAST(AVG(days_between_orders) OVER () AS DOUBLE) AS avg_days_between_orders FROM d
"""

FIRST_CATEGORY_SQL = f"""
WITH latest AS ({LATEST_DELIVERED_CUSTOMERS_SQL}),
it AS (
  SELECT DISTINCT c.customer_unique_id, o.order_purchase_timestamp, o.order_id, i.order_item_id,
         p.product_category_name
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  JOIN order_items i ON i.order_id = o.order_id
  JOIN products p ON p.product_id = i.product_id
  WHERE c.customer_unique_id IN (SELECT customer_unique_id FROM latest)
), firsts AS (
  SELECT customer_unique_id,
         ARG_MIN_NULL(product_category_name, (order_purchase_timestamp, order_id, order_item_id)) AS first_category
  FROM it GROUP BY 1
)
SELECT l.*, f.first_category FROM latest l LEFT JOIN firsts f USING (customer_unique_id)
"""
