"""Per-person customer summary: orders, cadence, spend, mix, payments,
reviews, delivery, sellers, RFM and cohort.

A person is a ``customer_unique_id``; one person may own many
``customer_id``. Every block is aggregated to one row per person from its own
child table, and the blocks are then joined one-to-one, so the per-person
hash partitioning is shared by all of those joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import calendar_days
from mercato.operators.ranking import group_ntile, ntile_by_limits
from mercato.plans.orders import join_customers, order_item_values, person_orders
from mercato.plans.business import order_payment_totals
from mercato.session import reliable_checkpoint
from mercato.sources.tables import Marketplace
from mercato.sources.versions import replace_table

PERSON = "customer_unique_id"
MONEY_SUM = "decimal(22,2)"
AS_OF = dt.date(2018, 9, 4)


def _persons(m: Marketplace) -> DataFrame:
    """One row per person with at least one order: ``PERSON``, ``_orders``."""
    return person_orders(m).groupBy(PERSON).agg(F.count(F.lit(1)).alias("_orders"))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def customer_order_metrics(m: Marketplace) -> DataFrame:
    """Order counts, first and last order dates, lifetime, delivered and canceled counts."""
    status = F.col("order_status")
    agg = person_orders(m).groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.to_date(F.min("order_purchase_timestamp")).alias("first_order_date"),
        F.to_date(F.max("order_purchase_timestamp")).alias("last_order_date"),
        F.count_if(status == "delivered").alias("delivered_orders"),
        F.count_if(status == "canceled").alias("canceled_orders"),
    )
    return agg.select(
        PERSON, "total_orders", "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").alias("customer_lifetime_days"),
        "delivered_orders", "canceled_orders",
        _ratio(F.col("canceled_orders"), F.col("total_orders")).alias("cancellation_rate"),
    )


def purchase_cadence(m: Marketplace, as_of: dt.date = AS_OF) -> DataFrame:
    """Mean calendar-day gap between consecutive orders and days since the last order.

    The gaps between consecutive orders (by purchase time) add up to the
    calendar days from the first to the last order, so the mean gap is that
    span over ``orders - 1``: one aggregation, no window over a person's
    history.
    """
    ts = F.col("order_purchase_timestamp")
    agg = person_orders(m).groupBy(PERSON).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    span = calendar_days(F.col("_last"), F.col("_first"))
    return agg.select(
        PERSON,
        F.when(F.col("_n") > 1, span.cast("double") / (F.col("_n") - 1)).alias("avg_days_between_orders"),
        F.datediff(F.lit(as_of), F.to_date("_last")).alias("days_since_last_order"),
    )


def _order_money(m: Marketplace) -> DataFrame:
    """Per order with a known customer: person, payments total, item value and freight."""
    return (
        person_orders(m).select("order_id", PERSON)
        .join(order_payment_totals(m).select("order_id", "paid"), "order_id", "left")
        .join(order_item_values(m), "order_id", "left")
    )


def customer_value(m: Marketplace) -> DataFrame:
    """Total payments, average order value, total freight and freight-to-price ratio."""
    agg = _order_money(m).groupBy(PERSON).agg(
        F.sum("paid").alias("_spend"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("freight").alias("_freight"),
        F.sum("value").alias("_value"),
    )
    return agg.select(
        PERSON,
        F.col("_spend").cast(MONEY_SUM).alias("total_spend"),
        _ratio(F.col("_spend"), F.col("_orders")).alias("avg_order_value"),
        F.col("_freight").cast(MONEY_SUM).alias("total_freight_cost"),
        F.when(F.col("_value") != 0, _ratio(F.col("_freight"), F.col("_value"))).alias(
            "freight_to_price_ratio"
        ),
    )


def _person_items(m: Marketplace) -> DataFrame:
    return m.items.select("order_id", "product_id", "seller_id").join(
        person_orders(m).select("order_id", PERSON, "customer_state"), "order_id"
    )


def top_n_structs(df: DataFrame, key: str, item: str, n: int, count_name: str) -> DataFrame:
    """Per ``key``, the ``n`` most frequent ``item`` values with their counts,
    sorted by count descending, then item ascending with NULL last.

    Counts per (key, item) first, so the window sees one row per pair.
    """
    counts = df.groupBy(key, item).agg(F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(item).asc_nulls_last()]
    ranked = counts.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    top = ranked.where(F.col("_r") <= n)
    return top.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_r", item, count_name))),
            lambda s: F.struct(s[item].alias(item), s[count_name].alias(count_name)),
        ).alias("_top")
    )


def customer_product_mix(m: Marketplace) -> DataFrame:
    """Distinct products and categories bought and the three categories with most units."""
    items = _person_items(m).join(
        m.products.select("product_id", "product_category_name"), "product_id", "left"
    )
    counts = items.groupBy(PERSON).agg(
        F.count_distinct("product_id").alias("unique_products_purchased"),
        F.count_distinct("product_category_name").alias("unique_categories_count"),
    )
    top = top_n_structs(items, PERSON, "product_category_name", 3, "category_count")
    return (
        _persons(m).join(counts, PERSON, "left").join(top, PERSON, "left")
        .select(
            PERSON,
            F.coalesce("unique_products_purchased", F.lit(0)).alias("unique_products_purchased"),
            F.coalesce("unique_categories_count", F.lit(0)).alias("unique_categories_count"),
            F.col("_top").alias("top_categories"),
        )
    )


def top_value(df: DataFrame, key: str, item: str, count_name: str | None = None) -> DataFrame:
    """Per ``key`` the most frequent ``item`` (ties by item ascending) and its count."""
    counts = df.groupBy(key, item).agg(F.count(F.lit(1)).alias("_cnt"))
    best = F.min_by(F.struct(F.col(item).alias("v"), F.col("_cnt").alias("c")),
                    F.struct((-F.col("_cnt")).alias("n"), F.col(item).alias("i")))
    out = counts.where(F.col(item).isNotNull()).groupBy(key).agg(best.alias("_best"))
    cols = [key, F.col("_best.v").alias(item)]
    if count_name:
        cols.append(F.col("_best.c").alias(count_name))
    return out.select(*cols)


def customer_payment_behavior(m: Marketplace) -> DataFrame:
    """Distinct payment types, mean installments and the most used type."""
    pays = m.payments.select("order_id", "payment_type", "payment_installments").join(
        person_orders(m).select("order_id", PERSON), "order_id"
    )
    stats = pays.groupBy(PERSON).agg(
        F.count_distinct("payment_type").alias("payment_methods_count"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    primary = top_value(pays, PERSON, "payment_type").withColumnRenamed(
        "payment_type", "primary_payment_method"
    )
    return (
        _persons(m).join(stats, PERSON, "left").join(primary, PERSON, "left")
        .select(
            PERSON,
            F.coalesce("payment_methods_count", F.lit(0)).alias("payment_methods_count"),
            "avg_installments", "primary_payment_method",
        )
    )


def customer_sentiment(avg: Column) -> Column:
    return F.when(avg > 4, "Positive").when(avg >= 3, "Neutral").when(avg.isNotNull(), "Negative")


def customer_review_behavior(m: Marketplace) -> DataFrame:
    """Review counts, mean score, review rate, star shares, days to review, sentiment."""
    po = person_orders(m).select("order_id", PERSON, "order_purchase_timestamp")
    reviews = m.reviews.select("review_id", "order_id", "review_score", "review_creation_date").join(
        po, "order_id"
    )
    score = F.col("review_score")
    stats = reviews.groupBy(PERSON).agg(
        F.count_distinct("review_id").alias("_reviews"),
        F.count(score).alias("_scored"),
        F.avg(score).alias("_avg"),
        F.count_if(score == 5).alias("_five"),
        F.count_if(score == 1).alias("_one"),
    )
    first = reviews.groupBy("order_id", PERSON, "order_purchase_timestamp").agg(
        F.min("review_creation_date").alias("_first")
    )
    days = first.groupBy(PERSON).agg(
        F.avg(calendar_days(F.col("_first"), F.col("order_purchase_timestamp"))).alias("_days")
    )
    j = _persons(m).join(stats, PERSON, "left").join(days, PERSON, "left")
    scored = F.coalesce(F.col("_scored"), F.lit(0)) > 0
    total = F.coalesce(F.col("_reviews"), F.lit(0))
    return j.select(
        PERSON,
        total.alias("total_reviews"),
        F.when(scored, F.col("_avg")).alias("avg_review_score"),
        _ratio(total, F.col("_orders")).alias("review_rate"),
        F.when(scored, _ratio(F.col("_five"), F.col("_scored"))).alias("five_star_percent"),
        F.when(scored, _ratio(F.col("_one"), F.col("_scored"))).alias("one_star_percent"),
        F.when(scored, F.col("_days")).alias("avg_days_to_review"),
        F.when(scored, customer_sentiment(F.col("_avg"))).alias("customer_sentiment"),
    )


def customer_delivery_experience(m: Marketplace) -> DataFrame:
    """Mean delivery days, mean days against the estimate and the on-time rate."""
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    agg = person_orders(m).groupBy(PERSON).agg(
        F.avg(calendar_days(delivered, F.col("order_purchase_timestamp"))).alias("avg_delivery_time"),
        F.avg(calendar_days(delivered, estimated)).alias("avg_delivery_vs_estimated"),
        F.count_if(F.to_date(delivered) <= F.to_date(estimated)).alias("_on_time"),
        F.count(F.lit(1)).alias("_orders"),
    )
    return agg.select(
        PERSON, "avg_delivery_time", "avg_delivery_vs_estimated",
        _ratio(F.col("_on_time"), F.col("_orders")).alias("on_time_delivery_rate"),
    )


def customer_seller_affinity(m: Marketplace) -> DataFrame:
    """Distinct sellers and the share of items sold from the customer's own state."""
    items = _person_items(m).join(m.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    same = F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    stats = items.groupBy(PERSON).agg(
        F.count_distinct("seller_id").alias("_sellers"),
        F.avg(same.cast("double")).alias("same_state_purchase_percent"),
    )
    return _persons(m).join(stats, PERSON, "left").select(
        PERSON,
        F.coalesce("_sellers", F.lit(0)).alias("unique_sellers"),
        "same_state_purchase_percent",
    )


def rfm_values(m: Marketplace, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency days, frequency and monetary value (0 without payments) per person."""
    money = _order_money(m).join(
        person_orders(m).select("order_id", "order_purchase_timestamp"), "order_id"
    )
    agg = money.groupBy(PERSON).agg(
        F.max("order_purchase_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("paid").alias("_paid"),
    )
    return agg.select(
        PERSON,
        F.datediff(F.lit(as_of), F.to_date("_last")).alias("recency_days"),
        "frequency",
        F.coalesce(F.col("_paid"), F.lit(0)).cast(MONEY_SUM).alias("monetary"),
    )


def with_rfm_score(scored: DataFrame) -> DataFrame:
    """``scored`` with the digits of the three scores as ``rfm_score``."""
    digits = [F.col(c).cast("string") for c in ("recency_score", "frequency_score", "monetary_score")]
    return scored.withColumn("rfm_score", F.concat(*digits))


def rfm_scores(m: Marketplace, as_of: dt.date = AS_OF, k: int = 5) -> DataFrame:
    """RFM values and their exact equal-count quintile scores (5 is best)."""
    return score_values(rfm_values(m, as_of), k)


def score_values(values: DataFrame, k: int = 5) -> DataFrame:
    """The RFM values of all persons with their scores; a person without a last order counts as the most recent."""
    scored = reliable_checkpoint(values)
    recency = F.coalesce(-F.col("recency_days"), F.lit(2**31 - 1))
    for value, name in [(recency, "recency_score"), (F.col("frequency"), "frequency_score"), (F.col("monetary"), "monetary_score")]:
        scored = ntile_by_limits(scored, value, PERSON, k, name)
    return with_rfm_score(scored).select(
        PERSON, "recency_days", "frequency", "monetary",
        "recency_score", "frequency_score", "monetary_score", "rfm_score",
    )


def rfm_segment(score: Column, r: Column, f: Column, mon: Column) -> Column:
    return (
        F.when(score == "111", "Lost")
        .when(score == "555", "Champions")
        .when(score.isin("554", "545", "455"), "Promising")
        .when(r == 5, "Recent Customers")
        .when((f == 1) & (mon == 1), "At Risk")
        .otherwise("Other")
    )


def with_rfm_segment(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "customer_segment",
        rfm_segment(F.col("rfm_score"), F.col("recency_score"), F.col("frequency_score"),
                    F.col("monetary_score")),
    )


def restated_scores(summary: DataFrame) -> DataFrame:
    """RFM scores and segments anew, from the rows of the customer summary."""
    values = summary.where("frequency is not null").select(PERSON, "recency_days", "frequency", "monetary")
    return with_rfm_segment(score_values(values)).drop("recency_days", "frequency", "monetary")


def rfm_segments(m: Marketplace, as_of: dt.date = AS_OF) -> DataFrame:
    """RFM score and the segment named by fixed rules (``111`` is tested first)."""
    return with_rfm_segment(rfm_scores(m, as_of)).select(PERSON, "rfm_score", "customer_segment")


def segment_migration(
    m: Marketplace, first: dt.date = dt.date(2016, 11, 1), last: dt.date = dt.date(2018, 9, 1)
) -> DataFrame:
    """Persons who move from one RFM segment to another between two month starts.

    On the first day of every month from ``first`` to ``last``, persons are
    segmented by the orders purchased before it. A person without a segment a
    month earlier comes from ``New``. ``share`` is taken over all persons who
    had the same segment before.

    Orders are summed per person and month before they are spread over the
    later dates.
    """
    ts = F.col("order_purchase_timestamp")
    known_from = F.greatest(F.add_months(F.trunc(F.to_date(ts), "month"), 1), F.lit(first))
    monthly = (
        person_orders(m).select("order_id", PERSON, ts)
        .join(order_payment_totals(m).select("order_id", "paid"), "order_id", "left")
        .groupBy(PERSON, known_from.alias("_from"))
        .agg(F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_orders"), F.sum("paid").alias("_paid"))
        .where(F.col("_from") <= F.lit(last))
    )
    dates = F.sequence("_from", F.lit(last), F.make_ym_interval(F.lit(0), F.lit(1)))
    values = monthly.withColumn("as_of", F.explode(dates)).groupBy("as_of", PERSON).agg(
        F.datediff("as_of", F.to_date(F.max("_last"))).alias("recency_days"),
        F.sum("_orders").alias("frequency"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY_SUM).alias("monetary"),
    )
    scored, key = values, F.col(PERSON).asc()
    for order, name in [(F.col("recency_days").desc(), "recency_score"), (F.col("frequency").asc(), "frequency_score"),
                        (F.col("monetary").asc(), "monetary_score")]:
        scored = group_ntile(scored, "as_of", [order, key], 5, name)
    before = F.lag("customer_segment").over(Window.partitionBy(PERSON).orderBy("as_of"))  # one row per month
    moves = with_rfm_segment(with_rfm_score(scored)).select(
        "as_of", F.coalesce(before, F.lit("New")).alias("from_segment"), F.col("customer_segment").alias("to_segment"))
    counts = moves.groupBy("as_of", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("persons"))
    everyone = F.sum("persons").over(Window.partitionBy("as_of", "from_segment"))
    return counts.withColumn("share", F.col("persons") / everyone)


def acquisition_cohort(m: Marketplace) -> DataFrame:
    """Year, quarter and month of each person's first order."""
    first = person_orders(m).groupBy(PERSON).agg(F.min("order_purchase_timestamp").alias("_first"))
    return first.select(
        PERSON,
        F.year("_first").alias("acquisition_year"),
        F.quarter("_first").alias("acquisition_quarter"),
        F.month("_first").alias("acquisition_month"),
    )


def cohort_retention(m: Marketplace) -> DataFrame:
    """Share of each acquisition-month cohort that orders in each later month.

    ``months_since_first`` = whole calendar months from the person's first
    order month; one row per (cohort month, offset) with at least one
    active person.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    active = person_orders(m).select(PERSON, month.alias("_m")).distinct()
    first = active.groupBy(PERSON).agg(F.min("_m").alias("_c"))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(first, PERSON).select(
        "_c", F.months_between("_m", "_c").cast("int").alias("months_since_first")
    )
    counts = offsets.groupBy("_c", "months_since_first").agg(F.count(F.lit(1)).alias("active_persons"))
    return counts.join(sizes, "_c").select(
        F.date_format("_c", "yyyy-MM").alias("cohort_month"), "months_since_first", "active_persons",
        "cohort_size", (F.col("active_persons") / F.col("cohort_size")).alias("retention_rate"),
    )


def latest_address(m: Marketplace) -> DataFrame:
    """Address of the customer_id of each person's latest order (ties by larger order_id)."""
    addr = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    out = person_orders(m).groupBy(PERSON).agg(
        F.max_by(addr, F.struct("order_purchase_timestamp", "order_id")).alias("_a")
    )
    return out.select(PERSON, "_a.*")


CUSTOMER_SUMMARY_COLUMNS = [
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "total_orders", "first_order_date", "last_order_date", "customer_lifetime_days",
    "delivered_orders", "canceled_orders", "cancellation_rate", "avg_days_between_orders",
    "days_since_last_order", "total_spend", "avg_order_value", "total_freight_cost",
    "freight_to_price_ratio", "unique_products_purchased", "unique_categories_count",
    "top_categories", "payment_methods_count", "avg_installments", "primary_payment_method",
    "total_reviews", "avg_review_score", "review_rate", "five_star_percent", "one_star_percent",
    "avg_days_to_review", "customer_sentiment", "avg_delivery_time", "avg_delivery_vs_estimated",
    "on_time_delivery_rate", "unique_sellers", "same_state_purchase_percent", "recency_days",
    "frequency", "monetary", "recency_score", "frequency_score", "monetary_score", "rfm_score",
    "customer_segment", "acquisition_year", "acquisition_quarter", "acquisition_month",
    "etl_timestamp",
]


def customer_summary(
    m: Marketplace, as_of: dt.date = AS_OF, etl_timestamp: dt.datetime | None = None
) -> DataFrame:
    """The 47-column per-person summary."""
    etl = etl_timestamp or dt.datetime.now(dt.timezone.utc)
    m = m.materialized({"person_orders": join_customers})
    blocks = [
        customer_order_metrics(m), purchase_cadence(m, as_of), customer_value(m),
        customer_product_mix(m), customer_payment_behavior(m), customer_review_behavior(m),
        customer_delivery_experience(m), customer_seller_affinity(m),
        with_rfm_segment(rfm_scores(m, as_of)),
        acquisition_cohort(m),
    ]
    out = latest_address(m)
    for block in blocks:
        out = out.join(block, PERSON, "left")
    return out.withColumn("etl_timestamp", F.lit(etl).cast("timestamp")).select(*CUSTOMER_SUMMARY_COLUMNS)


def build_customer_summary(
    m: Marketplace, target: str, as_of: dt.date = AS_OF, etl_timestamp: dt.datetime | None = None
) -> DataFrame:
    """Store the customer summary as the current version under ``target`` and return the stored table.

    A build that fails leaves the previous version in place.
    """
    return replace_table(customer_summary(m, as_of, etl_timestamp), target)


# Reference SQL (DuckDB dialect).

_PO = """
  SELECT o.*, c.customer_unique_id, c.customer_state, c.customer_city, c.customer_zip_code_prefix
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""
_CAL = "date_diff('day', CAST({b} AS DATE), CAST({a} AS DATE))"

CUSTOMER_ORDER_METRICS_SQL = f"""
WITH po AS ({_PO})
SELECT customer_unique_id, COUNT(*) AS total_orders,
  CAST(MIN(order_purchase_timestamp) AS DATE) AS first_order_date,
  CAST(MAX(order_purchase_timestamp) AS DATE) AS last_order_date,
  CAST({_CAL.format(a='MAX(order_purchase_timestamp)', b='MIN(order_purchase_timestamp)')} AS INTEGER) AS customer_lifetime_days,
  COUNT(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
  COUNT(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
  (COUNT(*) FILTER (WHERE order_status = 'canceled'))::DOUBLE / COUNT(*) AS cancellation_rate
FROM po GROUP BY 1
"""

PURCHASE_CADENCE_SQL = f"""
WITH po AS ({_PO}),
g AS (
  SELECT customer_unique_id, order_purchase_timestamp,
    {_CAL.format(a='order_purchase_timestamp', b='LAG(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)')} AS gap
  FROM po
)
SELECT customer_unique_id, AVG(gap) AS avg_days_between_orders,
  CAST(date_diff('day', CAST(MAX(order_purchase_timestamp) AS DATE), DATE '2018-09-04') AS INTEGER) AS days_since_last_order
FROM g GROUP BY 1
"""

_ORDER_MONEY = f"""
  SELECT po.order_id, po.customer_unique_id, po.order_purchase_timestamp, p.paid, v.value, v.freight
  FROM ({_PO}) po
  LEFT JOIN (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1) p
    ON p.order_id = po.order_id
  LEFT JOIN (SELECT order_id, SUM(price) AS value, SUM(freight_value) AS freight
             FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1) v ON v.order_id = po.order_id
"""

CUSTOMER_VALUE_SQL = f"""
WITH om AS ({_ORDER_MONEY})
SELECT customer_unique_id, CAST(SUM(paid) AS DECIMAL(22,2)) AS total_spend,
  SUM(paid)::DOUBLE / COUNT(*) AS avg_order_value,
  CAST(SUM(freight) AS DECIMAL(22,2)) AS total_freight_cost,
  CASE WHEN SUM(value) <> 0 THEN SUM(freight)::DOUBLE / SUM(value)::DOUBLE END AS freight_to_price_ratio
FROM om GROUP BY 1
"""

CUSTOMER_PRODUCT_MIX_SQL = f"""
WITH po AS ({_PO}),
it AS (
  SELECT po.customer_unique_id, i.product_id, p.product_category_name
  FROM po JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = po.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
),
c AS (SELECT customer_unique_id, product_category_name, COUNT(*) AS category_count FROM it GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_unique_id
        ORDER BY category_count DESC, product_category_name ASC NULLS LAST) AS rn FROM c),
top AS (
  SELECT customer_unique_id,
    list({{'product_category_name': product_category_name, 'category_count': category_count}} ORDER BY rn) AS top_categories
  FROM r WHERE rn <= 3 GROUP BY 1
),
d AS (SELECT customer_unique_id, COUNT(DISTINCT product_id) AS up, COUNT(DISTINCT product_category_name) AS uc
      FROM it GROUP BY 1)
SELECT p.customer_unique_id, COALESCE(d.up, 0) AS unique_products_purchased,
  COALESCE(d.uc, 0) AS unique_categories_count, top.top_categories
FROM (SELECT DISTINCT customer_unique_id FROM po) p
LEFT JOIN d USING (customer_unique_id) LEFT JOIN top USING (customer_unique_id)
"""

CUSTOMER_PAYMENT_BEHAVIOR_SQL = f"""
WITH po AS ({_PO}),
pay AS (
  SELECT po.customer_unique_id, p.payment_type, p.payment_installments
  FROM po JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = po.order_id
),
t AS (SELECT customer_unique_id, payment_type, COUNT(*) AS n FROM pay GROUP BY 1, 2),
best AS (SELECT customer_unique_id, ARG_MIN(payment_type, (-n, payment_type)) AS primary_payment_method
         FROM t GROUP BY 1),
s AS (SELECT customer_unique_id, COUNT(DISTINCT payment_type) AS payment_methods_count,
        AVG(payment_installments) AS avg_installments FROM pay GROUP BY 1)
SELECT p.customer_unique_id, COALESCE(s.payment_methods_count, 0) AS payment_methods_count,
  s.avg_installments, best.primary_payment_method
FROM (SELECT DISTINCT customer_unique_id FROM po) p
LEFT JOIN s USING (customer_unique_id) LEFT JOIN best USING (customer_unique_id)
"""

CUSTOMER_REVIEW_BEHAVIOR_SQL = f"""
WITH po AS ({_PO}),
r AS (
  SELECT DISTINCT r.review_id, r.order_id, r.review_score, r.review_creation_date, po.customer_unique_id,
    po.order_purchase_timestamp
  FROM (SELECT DISTINCT * FROM order_reviews) r JOIN po ON po.order_id = r.order_id
),
s AS (
  SELECT customer_unique_id, COUNT(DISTINCT review_id) AS n, COUNT(review_score) AS scored,
    AVG(review_score) AS avg_s,
    COUNT(*) FILTER (WHERE review_score = 5) AS five, COUNT(*) FILTER (WHERE review_score = 1) AS one
  FROM r GROUP BY 1
),
fo AS (SELECT customer_unique_id, order_id, order_purchase_timestamp, MIN(review_creation_date) AS f FROM r GROUP BY 1, 2, 3),
d AS (SELECT customer_unique_id, AVG({_CAL.format(a='f', b='order_purchase_timestamp')}) AS days FROM fo GROUP BY 1),
p AS (SELECT customer_unique_id, COUNT(*) AS orders FROM po GROUP BY 1)
SELECT p.customer_unique_id, COALESCE(s.n, 0) AS total_reviews,
  CASE WHEN s.scored > 0 THEN s.avg_s END AS avg_review_score,
  COALESCE(s.n, 0)::DOUBLE / p.orders AS review_rate,
  CASE WHEN s.scored > 0 THEN s.five::DOUBLE / s.scored END AS five_star_percent,
  CASE WHEN s.scored > 0 THEN s.one::DOUBLE / s.scored END AS one_star_percent,
  CASE WHEN s.scored > 0 THEN d.days END AS avg_days_to_review,
  CASE WHEN s.scored > 0 THEN CASE WHEN s.avg_s > 4 THEN 'Positive' WHEN s.avg_s >= 3 THEN 'Neutral'
    ELSE 'Negative' END END AS customer_sentiment
FROM p LEFT JOIN s USING (customer_unique_id) LEFT JOIN d USING (customer_unique_id)
"""

CUSTOMER_DELIVERY_EXPERIENCE_SQL = f"""
WITH po AS ({_PO})
SELECT customer_unique_id,
  AVG({_CAL.format(a='order_delivered_customer_date', b='order_purchase_timestamp')}) AS avg_delivery_time,
  AVG({_CAL.format(a='order_delivered_customer_date', b='order_estimated_delivery_date')}) AS avg_delivery_vs_estimated,
  (COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE)))::DOUBLE
    / COUNT(*) AS on_time_delivery_rate
FROM po GROUP BY 1
"""

CUSTOMER_SELLER_AFFINITY_SQL = f"""
WITH po AS ({_PO}),
it AS (
  SELECT po.customer_unique_id, i.seller_id, COALESCE(s.seller_state = po.customer_state, FALSE) AS same
  FROM po JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = po.order_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
),
a AS (SELECT customer_unique_id, COUNT(DISTINCT seller_id) AS us, AVG(CASE WHEN same THEN 1.0 ELSE 0.0 END) AS sp
      FROM it GROUP BY 1)
SELECT p.customer_unique_id, COALESCE(a.us, 0) AS unique_sellers, a.sp::DOUBLE AS same_state_purchase_percent
FROM (SELECT DISTINCT customer_unique_id FROM po) p LEFT JOIN a USING (customer_unique_id)
"""

_RFM_VALUES = f"""
  SELECT customer_unique_id,
    CAST(date_diff('day', CAST(MAX(order_purchase_timestamp) AS DATE), DATE '2018-09-04') AS INTEGER) AS recency_days,
    COUNT(*) AS frequency, CAST(COALESCE(SUM(paid), 0) AS DECIMAL(22,2)) AS monetary
  FROM ({_ORDER_MONEY}) GROUP BY 1
"""

RFM_SCORES_SQL = f"""
WITH v AS ({_RFM_VALUES}),
s AS (
  SELECT *,
    CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS recency_score,
    CAST(NTILE(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS frequency_score,
    CAST(NTILE(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS monetary_score
  FROM v
)
SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) || CAST(monetary_score AS VARCHAR) AS rfm_score
FROM s
"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_unique_id, rfm_score,
  CASE WHEN rfm_score = '111' THEN 'Lost' WHEN rfm_score = '555' THEN 'Champions'
    WHEN rfm_score IN ('554', '545', '455') THEN 'Promising' WHEN recency_score = 5 THEN 'Recent Customers'
    WHEN frequency_score = 1 AND monetary_score = 1 THEN 'At Risk' ELSE 'Other' END AS customer_segment
FROM ({RFM_SCORES_SQL})
"""

COHORT_RETENTION_SQL = f"""
WITH po AS ({_PO}),
a AS (SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS m FROM po),
f AS (SELECT customer_unique_id, MIN(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, COUNT(*) AS cohort_size FROM f GROUP BY 1),
o AS (SELECT f.c, CAST(date_diff('month', f.c, a.m) AS INTEGER) AS months_since_first
      FROM a JOIN f USING (customer_unique_id))
SELECT strftime(o.c, '%Y-%m') AS cohort_month, o.months_since_first, COUNT(*) AS active_persons, s.cohort_size,
  COUNT(*)::DOUBLE / s.cohort_size AS retention_rate
FROM o JOIN s USING (c) GROUP BY o.c, o.months_since_first, s.cohort_size
"""

ACQUISITION_COHORT_SQL = f"""
WITH po AS ({_PO})
SELECT customer_unique_id, CAST(year(MIN(order_purchase_timestamp)) AS INTEGER) AS acquisition_year,
  CAST(quarter(MIN(order_purchase_timestamp)) AS INTEGER) AS acquisition_quarter,
  CAST(month(MIN(order_purchase_timestamp)) AS INTEGER) AS acquisition_month
FROM po GROUP BY 1
"""

SEGMENT_MIGRATION_SQL = """
WITH dates AS (SELECT CAST(UNNEST(generate_series(DATE '2016-11-01', DATE '2018-09-01', INTERVAL 1 MONTH)) AS DATE) AS as_of),
paid AS (SELECT order_id, SUM(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
v AS (
  SELECT as_of, customer_unique_id AS person, DATE_DIFF('day', CAST(MAX(order_purchase_timestamp) AS DATE), as_of) AS recency,
    COUNT(*) AS frequency, COALESCE(SUM(paid), 0) AS monetary
  FROM dates JOIN shop_orders ON order_purchase_timestamp < as_of JOIN customers USING (customer_id)
    LEFT JOIN paid USING (order_id)
  GROUP BY 1, 2),
q AS (
  SELECT as_of, person, NTILE(5) OVER (PARTITION BY as_of ORDER BY recency DESC, person) AS r,
    NTILE(5) OVER (PARTITION BY as_of ORDER BY frequency, person) AS f,
    NTILE(5) OVER (PARTITION BY as_of ORDER BY monetary, person) AS m
  FROM v),
s AS (
  SELECT as_of, person, CASE WHEN r = 1 AND f = 1 AND m = 1 THEN 'Lost' WHEN r = 5 AND f = 5 AND m = 5 THEN 'Champions'
    WHEN (r, f, m) IN ((5, 5, 4), (5, 4, 5), (4, 5, 5)) THEN 'Promising' WHEN r = 5 THEN 'Recent Customers'
    WHEN f = 1 AND m = 1 THEN 'At Risk' ELSE 'Other' END AS segment
  FROM q),
moves AS (
  SELECT b.as_of, COALESCE(a.segment, 'New') AS from_segment, b.segment AS to_segment
  FROM s b LEFT JOIN s a ON a.person = b.person AND a.as_of = b.as_of - INTERVAL 1 MONTH)
SELECT as_of, from_segment, to_segment, COUNT(*) AS persons,
  COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY as_of, from_segment) AS share
FROM moves GROUP BY 1, 2, 3
"""
