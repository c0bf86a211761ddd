"""Per-order summary: delivery, items, categories, payments, reviews, history.

Every child table is rolled up to one row per ``order_id`` on its own and
only then left-joined to the order, so items, payments and reviews never
multiply each other. The rollups group on ``order_id``, the key the item and
payment tables are already hash-partitioned on, so the final joins reuse that
partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.dates import calendar_days
from mercato.operators.ranking import null_safe_join, percentile_from_counts, with_rank_counts
from mercato.sources.tables import Marketplace
from mercato.sources.versions import replace_table

MONEY_SUM = "decimal(22,2)"
PERSON = "customer_unique_id"


def join_customers(m: Marketplace) -> DataFrame:
    return m.orders.join(
        m.customers.select(
            "customer_id", PERSON, "customer_zip_code_prefix", "customer_city", "customer_state"
        ),
        "customer_id",
    )


def person_orders(m: Marketplace) -> DataFrame:
    """Orders whose customer is known, with the person and the customer's address."""
    return m.shared("person_orders", lambda: join_customers(m))


def order_item_values(m: Marketplace) -> DataFrame:
    """One row per order with items: ``value`` = sum of prices, ``freight`` = sum of freight."""
    return m.items.groupBy("order_id").agg(
        F.sum("price").alias("value"), F.sum("freight_value").alias("freight")
    )


def order_delivery_metrics(m: Marketplace) -> DataFrame:
    """Calendar days to delivery, days late against the estimate, on-time flag."""
    delivered = F.col("order_delivered_customer_date")
    delay = calendar_days(delivered, F.col("order_estimated_delivery_date"))
    return m.orders.select(
        "order_id",
        calendar_days(delivered, F.col("order_purchase_timestamp")).alias("actual_delivery_time_days"),
        delay.alias("delivery_delay_days"),
        (delay <= 0).alias("is_delivered_on_time"),
    )


def order_item_rollup(m: Marketplace) -> DataFrame:
    """Item counts, distinct products and sellers, value, freight, mean price, seller list.

    Distinct counts use the size of a per-order set: the sets are small and
    this avoids the row expansion of several COUNT(DISTINCT) in one aggregate.
    """
    sellers = F.array_sort(F.collect_set("seller_id"))
    return m.items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.size(F.collect_set("product_id")).cast("bigint").alias("unique_products"),
        F.size(sellers).cast("bigint").alias("unique_sellers"),
        F.sum("price").cast(MONEY_SUM).alias("total_order_value"),
        F.sum("freight_value").cast(MONEY_SUM).alias("total_freight_value"),
        F.avg(F.col("price").cast("double")).alias("avg_item_price"),
        F.array_join(sellers, ",").alias("seller_ids_string"),
    )


def order_categories(m: Marketplace) -> DataFrame:
    """Sorted distinct non-NULL categories of each order's items."""
    cats = m.items.select("order_id", "product_id").join(
        m.products.select("product_id", "product_category_name"), "product_id", "left"
    )
    return cats.groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_category_name")).alias("product_categories")
    )


PAYMENT_TYPES = ["credit_card", "voucher", "boleto", "debit_card"]


def order_payment_rollup(m: Marketplace) -> DataFrame:
    """Payment rows, installments, types, total and the amount per payment type."""
    typed = [
        F.sum(F.when(F.col("payment_type") == t, F.col("payment_value")).otherwise(F.lit(0)))
        .cast(MONEY_SUM)
        .alias(f"{t}_amount")
        for t in PAYMENT_TYPES
    ]
    return m.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_installments").cast("bigint").alias("payment_installments_count"),
        F.array_sort(F.collect_set("payment_type")).alias("payment_types"),
        F.sum("payment_value").cast(MONEY_SUM).alias("total_payment_amount"),
        *typed,
    )


def satisfaction(avg: str = "avg_review_score"):
    c = F.col(avg)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(c >= 4, "satisfied")
        .when(c >= 2.5, "neutral")
        .otherwise("dissatisfied")
    )


def order_review_rollup(m: Marketplace) -> DataFrame:
    """Review counts, score statistics, titles, joined messages and days to first review."""
    reviews = m.reviews.join(
        m.orders.select("order_id", "order_purchase_timestamp"), "order_id", "left"
    )
    msg = F.col("review_comment_message")
    entry = F.when(msg.isNotNull(), F.struct("review_creation_date", "review_id", msg.alias("m")))
    messages = F.array_sort(F.collect_list(entry))
    out = reviews.groupBy("order_id").agg(
        F.size(F.collect_set("review_id")).cast("bigint").alias("total_reviews"),
        F.avg("review_score").alias("avg_review_score"),
        F.min("review_score").alias("min_review_score"),
        F.max("review_score").alias("max_review_score"),
        F.array_sort(F.collect_set("review_comment_title")).alias("review_titles"),
        messages.alias("_msgs"),
        F.min(calendar_days(F.col("review_creation_date"), F.col("order_purchase_timestamp"))).alias(
            "days_to_review"
        ),
    )
    joined = F.array_join(F.transform("_msgs", lambda s: s["m"]), " ")
    return out.select(
        "order_id", "total_reviews", "avg_review_score", "min_review_score", "max_review_score",
        "review_titles",
        F.when(F.size("_msgs") > 0, joined).alias("review_messages"),
        "days_to_review",
        satisfaction().alias("customer_satisfaction_category"),
    )


def order_location_match(m: Marketplace) -> DataFrame:
    """Whether any seller of the order is in the customer's state (NULL never matches)."""
    items = (
        m.items.select("order_id", "seller_id")
        .join(person_orders(m).select("order_id", "customer_state"), "order_id")
        .join(m.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    same = F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    return items.groupBy("order_id").agg(F.bool_or(same).alias("customer_seller_location_match"))


def order_history(m: Marketplace) -> DataFrame:
    """Rank of each order among its person's orders by purchase time (ties share).

    rank = 1 + the person's orders with a strictly earlier purchase time,
    computed by :func:`rank_counts` so a person with a huge history is not
    one window task.
    """
    po = person_orders(m).select("order_id", PERSON, "order_purchase_timestamp")
    ranked = with_rank_counts(po, [PERSON], "order_purchase_timestamp")
    return ranked.select(
        "order_id", (F.col("_less") + 1).cast("int").alias("order_sequence_number")
    ).withColumn("is_repeat_order", F.col("order_sequence_number") > 1)


def _orders_with_items(m: Marketplace) -> DataFrame:
    return person_orders(m).select(
        "order_id", PERSON, "customer_state", "order_purchase_timestamp",
        "order_delivered_customer_date",
    ).join(order_item_values(m), "order_id")


def order_vs_customer_average(m: Marketplace) -> DataFrame:
    """Order item value minus the mean item value of its person's orders."""
    orders = _orders_with_items(m)
    mean = orders.groupBy(PERSON).agg(F.avg("value").alias("_mean"))
    return orders.join(mean, PERSON).select(
        "order_id", (F.col("value") - F.col("_mean")).cast("double").alias("order_value_vs_customer_avg")
    )


def repeat_seller_purchase(m: Marketplace) -> DataFrame:
    """Whether a seller of the order sold to the same person in a strictly earlier order."""
    pairs = (
        m.items.select("order_id", "seller_id")
        .join(person_orders(m).select("order_id", PERSON, "order_purchase_timestamp"), "order_id")
        .distinct()
    )
    first = pairs.groupBy(PERSON, "seller_id").agg(F.min("order_purchase_timestamp").alias("_first"))
    flagged = pairs.join(first, [PERSON, "seller_id"]).select(
        "order_id", (F.col("_first") < F.col("order_purchase_timestamp")).alias("_repeat")
    )
    return flagged.groupBy("order_id").agg(F.bool_or("_repeat").alias("is_repeat_seller_purchase"))


def compare_in_state(orders: DataFrame) -> DataFrame:
    """``order_id, customer_state, value, days`` to each order's percentile and days against the mean of its state.

    NULL state is one group.
    """
    ranked = with_rank_counts(orders, ["customer_state"], "value")
    means = orders.groupBy("customer_state").agg(F.avg("days").alias("_state_days"))
    joined = null_safe_join(ranked, means, ["customer_state"])
    return joined.select(
        "order_id",
        percentile_from_counts(F.col("_less"), F.col("_n")).alias("state_order_value_percentile"),
        (F.col("days") - F.col("_state_days")).cast("double").alias("delivery_speed_vs_state_avg"),
    )


def state_comparison(m: Marketplace) -> DataFrame:
    """Percentile of the order value within the customer's state and delivery
    days against the state mean. NULL state is one group."""
    days = calendar_days(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp"))
    return compare_in_state(_orders_with_items(m).select("order_id", "customer_state", "value", days.alias("days")))


def restated_in_state(summary: DataFrame) -> DataFrame:
    """The state comparison anew, from rows of the order summary that hold whole states."""
    return compare_in_state(summary.where("total_items is not null").select(
        "order_id", "customer_state", F.col("total_order_value").alias("value"),
        F.col("actual_delivery_time_days").alias("days")))


def season(ts: str = "order_purchase_timestamp"):
    month = F.month(ts)
    return (
        F.when(month == 11, "black_friday")
        .when(month == 12, "christmas")
        .when(month == 4, "easter")
        .otherwise("regular")
    )


def value_band(value: str = "value"):
    v = F.col(value)
    return F.when(v >= 300, "high").when(v >= 100, "medium").otherwise("low")


def order_business_categories(m: Marketplace) -> DataFrame:
    """Value band (NULL value is 'low'), gross profit and shopping season."""
    orders = m.orders.select("order_id", "order_purchase_timestamp").join(
        order_item_values(m), "order_id", "left"
    )
    return orders.select(
        "order_id",
        value_band().alias("order_value_category"),
        (F.col("value") - F.col("freight")).cast("decimal(23,2)").alias("gross_profit"),
        season().alias("shopping_season_category"),
    )


ORDER_SUMMARY_COLUMNS = [
    "order_id", "customer_unique_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_zip_code_prefix", "customer_city", "customer_state",
    "actual_delivery_time_days", "delivery_delay_days", "is_delivered_on_time", "total_items",
    "unique_products", "unique_sellers", "total_order_value", "total_freight_value",
    "avg_item_price", "seller_ids_string", "product_categories", "payment_count",
    "payment_installments_count", "payment_types", "total_payment_amount", "credit_card_amount",
    "voucher_amount", "boleto_amount", "debit_card_amount", "total_reviews", "avg_review_score",
    "min_review_score", "max_review_score", "review_titles", "review_messages", "days_to_review",
    "customer_satisfaction_category", "customer_seller_location_match", "order_sequence_number",
    "is_repeat_order", "order_value_vs_customer_avg", "is_repeat_seller_purchase",
    "state_order_value_percentile", "delivery_speed_vs_state_avg", "order_value_category",
    "gross_profit", "shopping_season_category", "etl_timestamp",
]


def order_summary(m: Marketplace, etl_timestamp: dt.datetime | None = None) -> DataFrame:
    """The 49-column per-order summary, one row per order with a known customer."""
    etl = etl_timestamp or dt.datetime.now(dt.timezone.utc)
    m = m.materialized({"person_orders": join_customers})
    base = person_orders(m).drop("customer_id")
    blocks = [
        order_delivery_metrics(m), order_item_rollup(m), order_categories(m),
        order_payment_rollup(m), order_review_rollup(m), order_location_match(m),
        order_history(m), order_vs_customer_average(m), repeat_seller_purchase(m),
        state_comparison(m), order_business_categories(m),
    ]
    out = base
    for block in blocks:
        out = out.join(block, "order_id", "left")
    return out.withColumn("etl_timestamp", F.lit(etl).cast("timestamp")).select(*ORDER_SUMMARY_COLUMNS)


def build_order_summary(m: Marketplace, target: str, etl_timestamp: dt.datetime | None = None) -> DataFrame:
    """Store the order summary as the current version under ``target`` and return the stored table.

    A build that fails leaves the previous version in place.
    """
    return replace_table(order_summary(m, etl_timestamp), target)


# Reference SQL (DuckDB dialect).

_CAL = "CAST(date_diff('day', CAST({b} AS DATE), CAST({a} AS DATE)) AS INTEGER)"

ORDER_DELIVERY_METRICS_SQL = f"""
SELECT order_id,
  {_CAL.format(a='order_delivered_customer_date', b='order_purchase_timestamp')} AS actual_delivery_time_days,
  {_CAL.format(a='order_delivered_customer_date', b='order_estimated_delivery_date')} AS delivery_delay_days,
  {_CAL.format(a='order_delivered_customer_date', b='order_estimated_delivery_date')} <= 0 AS is_delivered_on_time
FROM shop_orders
"""

ORDER_ITEM_ROLLUP_SQL = """
WITH it AS (SELECT DISTINCT * FROM order_items)
SELECT order_id, COUNT(*) AS total_items, COUNT(DISTINCT product_id) AS unique_products,
  COUNT(DISTINCT seller_id) AS unique_sellers,
  CAST(SUM(price) AS DECIMAL(22,2)) AS total_order_value,
  CAST(SUM(freight_value) AS DECIMAL(22,2)) AS total_freight_value,
  AVG(CAST(price AS DOUBLE)) AS avg_item_price,
  array_to_string(list_sort(list_distinct(list(seller_id))), ',') AS seller_ids_string
FROM it GROUP BY order_id
"""

ORDER_CATEGORIES_SQL = """
SELECT i.order_id, list_sort(list_distinct(list(p.product_category_name))) AS product_categories
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
GROUP BY i.order_id
"""

ORDER_PAYMENT_ROLLUP_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments)
SELECT order_id, COUNT(*) AS payment_count, CAST(SUM(payment_installments) AS BIGINT) AS payment_installments_count,
  list_sort(list_distinct(list(payment_type))) AS payment_types,
  CAST(SUM(payment_value) AS DECIMAL(22,2)) AS total_payment_amount,
  CAST(SUM(CASE WHEN payment_type = 'credit_card' THEN payment_value ELSE 0 END) AS DECIMAL(22,2)) AS credit_card_amount,
  CAST(SUM(CASE WHEN payment_type = 'voucher' THEN payment_value ELSE 0 END) AS DECIMAL(22,2)) AS voucher_amount,
  CAST(SUM(CASE WHEN payment_type = 'boleto' THEN payment_value ELSE 0 END) AS DECIMAL(22,2)) AS boleto_amount,
  CAST(SUM(CASE WHEN payment_type = 'debit_card' THEN payment_value ELSE 0 END) AS DECIMAL(22,2)) AS debit_card_amount
FROM p GROUP BY order_id
"""

ORDER_REVIEW_ROLLUP_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM order_reviews),
g AS (
  SELECT r.order_id, COUNT(DISTINCT r.review_id) AS total_reviews,
    AVG(r.review_score) AS avg_review_score, MIN(r.review_score) AS min_review_score,
    MAX(r.review_score) AS max_review_score,
    list_sort(list_distinct(list(r.review_comment_title))) AS review_titles,
    string_agg(r.review_comment_message, ' ' ORDER BY r.review_creation_date, r.review_id) AS review_messages,
    MIN({_CAL.format(a='r.review_creation_date', b='o.order_purchase_timestamp')}) AS days_to_review
  FROM r LEFT JOIN shop_orders o ON o.order_id = r.order_id
  GROUP BY r.order_id
)
SELECT *, CASE WHEN avg_review_score IS NULL THEN NULL WHEN avg_review_score >= 4 THEN 'satisfied'
  WHEN avg_review_score >= 2.5 THEN 'neutral' ELSE 'dissatisfied' END AS customer_satisfaction_category
FROM g
"""

_PERSON_ORDERS = """
  SELECT o.*, c.customer_unique_id, c.customer_state, c.customer_city, c.customer_zip_code_prefix
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""

ORDER_LOCATION_MATCH_SQL = f"""
WITH po AS ({_PERSON_ORDERS}), it AS (SELECT DISTINCT * FROM order_items)
SELECT po.order_id, COALESCE(BOOL_OR(COALESCE(s.seller_state = po.customer_state, FALSE)), FALSE)
  AS customer_seller_location_match
FROM po JOIN it ON it.order_id = po.order_id LEFT JOIN sellers s ON s.seller_id = it.seller_id
GROUP BY po.order_id
"""

ORDER_HISTORY_SQL = f"""
WITH po AS ({_PERSON_ORDERS})
SELECT order_id,
  CAST(RANK() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS INTEGER) AS order_sequence_number,
  RANK() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) > 1 AS is_repeat_order
FROM po
"""

_ORDER_VALUES = f"""
  SELECT po.order_id, po.customer_unique_id, po.customer_state, po.order_purchase_timestamp,
    po.order_delivered_customer_date, SUM(it.price) AS value
  FROM ({_PERSON_ORDERS}) po JOIN (SELECT DISTINCT * FROM order_items) it ON it.order_id = po.order_id
  GROUP BY ALL
"""

ORDER_VS_CUSTOMER_AVERAGE_SQL = f"""
WITH v AS ({_ORDER_VALUES})
SELECT order_id, CAST(value AS DOUBLE) - AVG(CAST(value AS DOUBLE)) OVER (PARTITION BY customer_unique_id)
  AS order_value_vs_customer_avg
FROM v
"""

REPEAT_SELLER_PURCHASE_SQL = f"""
WITH po AS ({_PERSON_ORDERS}),
p AS (
  SELECT DISTINCT po.order_id, po.customer_unique_id, it.seller_id, po.order_purchase_timestamp
  FROM po JOIN order_items it ON it.order_id = po.order_id
)
SELECT a.order_id, BOOL_OR(EXISTS (
  SELECT 1 FROM p b WHERE b.customer_unique_id = a.customer_unique_id AND b.seller_id = a.seller_id
    AND b.order_purchase_timestamp < a.order_purchase_timestamp)) AS is_repeat_seller_purchase
FROM p a GROUP BY a.order_id
"""

STATE_COMPARISON_SQL = f"""
WITH v AS ({_ORDER_VALUES}),
d AS (SELECT *, {_CAL.format(a='order_delivered_customer_date', b='order_purchase_timestamp')} AS days FROM v)
SELECT order_id,
  CAST(PERCENT_RANK() OVER (PARTITION BY customer_state ORDER BY value) AS DOUBLE) AS state_order_value_percentile,
  CAST(days - AVG(days) OVER (PARTITION BY customer_state) AS DOUBLE) AS delivery_speed_vs_state_avg
FROM d
"""

ORDER_BUSINESS_CATEGORIES_SQL = """
WITH v AS (
  SELECT order_id, SUM(price) AS value, SUM(freight_value) AS freight
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
)
SELECT o.order_id,
  CASE WHEN v.value >= 300 THEN 'high' WHEN v.value >= 100 THEN 'medium' ELSE 'low' END AS order_value_category,
  CAST(v.value - v.freight AS DECIMAL(23,2)) AS gross_profit,
  CASE month(o.order_purchase_timestamp) WHEN 11 THEN 'black_friday' WHEN 12 THEN 'christmas'
    WHEN 4 THEN 'easter' ELSE 'regular' END AS shopping_season_category
FROM shop_orders o LEFT JOIN v ON v.order_id = o.order_id
"""
