"""Per-product summary for the whole catalogue, unsold products included.

Sales are item rows (one unit each) joined to their order. Every block is
aggregated per product and left-joined to the catalogue. Hot products are
handled by partial (map-side) aggregation; windows only run over compacted
rows (per product and month, or per category and distinct value), never over
raw item rows of one product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.dates import calendar_days
from mercato.operators.ranking import null_safe_join, percentile_from_counts, rank_counts
from mercato.plans.customers import top_value
from mercato.plans.orders import join_customers, order_history, person_orders
from mercato.session import reliable_checkpoint
from mercato.sources.tables import Marketplace
from mercato.sources.versions import replace_table

MONEY_SUM = "decimal(22,2)"
AS_OF = dt.date(2018, 9, 4)
PERSON = "customer_unique_id"


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def join_orders(m: Marketplace) -> DataFrame:
    return m.items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    ).join(
        m.orders.select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp",
            "order_delivered_customer_date", "order_estimated_delivery_date",
        ),
        "order_id",
    )


def sales(m: Marketplace) -> DataFrame:
    """Item rows joined to their order (every status)."""
    return m.shared("sales", lambda: join_orders(m))


def _catalogue(m: Marketplace) -> DataFrame:
    return m.products.select("product_id")


def product_sales(m: Marketplace, as_of: dt.date = AS_OF) -> DataFrame:
    """Orders, units, first and last sale, lifetime, revenue, prices, velocity."""
    ts = F.col("order_purchase_timestamp")
    agg = sales(m).groupBy("product_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_units_sold"),
        F.to_date(F.min(ts)).alias("first_order_date"),
        F.to_date(F.max(ts)).alias("last_order_date"),
        F.sum("price").alias("_revenue"),
        F.avg(F.col("price").cast("double")).alias("avg_price"),
        F.sum("freight_value").alias("_freight"),
    )
    life = F.datediff("last_order_date", "first_order_date")
    agg = agg.select(
        "product_id", "total_orders", "total_units_sold", "first_order_date", "last_order_date",
        life.alias("product_lifetime_days"),
        F.col("_revenue").cast(MONEY_SUM).alias("total_revenue"),
        "avg_price",
        F.col("_freight").cast(MONEY_SUM).alias("total_freight_value"),
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last_order"),
        F.when(life > 0, _ratio(F.col("total_units_sold"), life)).alias("sales_velocity"),
        F.when(life > 0, _ratio(F.col("_revenue"), life)).alias("daily_revenue"),
    )
    out = _catalogue(m).join(agg, "product_id", "left")
    return out.withColumns({
        "total_orders": F.coalesce("total_orders", F.lit(0)),
        "total_units_sold": F.coalesce("total_units_sold", F.lit(0)),
    })


def product_seller_stats(m: Marketplace) -> DataFrame:
    """Distinct sellers, top seller and its share, units per seller, HHI."""
    per_seller = m.items.groupBy("product_id", "seller_id").agg(F.count(F.lit(1)).alias("_u"))
    best = F.min_by(
        F.struct(F.col("seller_id").alias("s"), F.col("_u").alias("u")),
        F.struct((-F.col("_u")).alias("n"), F.col("seller_id").alias("i")),
    )
    agg = per_seller.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_sellers"),
        F.sum("_u").alias("_units"),
        F.sum(F.col("_u") * F.col("_u")).alias("_sq"),
        best.alias("_best"),
    )
    out = _catalogue(m).join(agg, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce("_sellers", F.lit(0)).alias("unique_sellers_count"),
        F.col("_best.s").alias("top_seller_id"),
        F.col("_best.u").alias("top_seller_units"),
        _ratio(F.col("_best.u"), F.col("_units")).alias("top_seller_share"),
        _ratio(F.col("_units"), F.col("_sellers")).alias("seller_concentration_index"),
        _ratio(F.col("_sq"), F.col("_units") * F.col("_units")).alias("seller_hhi"),
    )


def product_customer_reach(m: Marketplace) -> DataFrame:
    """Distinct buying persons, their distinct states and the state with most buyers."""
    buyers = (
        sales(m).select("product_id", "customer_id")
        .join(m.customers.select("customer_id", PERSON, "customer_state"), "customer_id")
        .select("product_id", PERSON, "customer_state")
        .distinct()
    )
    reach = buyers.groupBy("product_id").agg(
        F.count_distinct(PERSON).alias("unique_customers"),
        F.count_distinct("customer_state").alias("customer_states_count"),
    )
    top = top_value(buyers, "product_id", "customer_state").withColumnRenamed(
        "customer_state", "top_customer_state"
    )
    out = _catalogue(m).join(reach, "product_id", "left").join(top, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce("unique_customers", F.lit(0)).alias("unique_customers"),
        F.coalesce("customer_states_count", F.lit(0)).alias("customer_states_count"),
        "top_customer_state",
    )


def product_sentiment(avg: Column) -> Column:
    return F.when(avg >= 4, "positive").when(avg >= 3, "neutral").when(avg.isNotNull(), "negative")


def product_reviews(m: Marketplace) -> DataFrame:
    """Reviews of orders containing the product, counted once per (product, order)."""
    pairs = sales(m).select("product_id", "order_id", "order_purchase_timestamp").distinct()
    reviews = m.reviews.select(
        "review_id", "order_id", "review_score", "review_comment_message", "review_creation_date"
    )
    rows = pairs.join(reviews, "order_id")
    score = F.col("review_score")
    stats = rows.groupBy("product_id").agg(
        F.count_distinct("review_id").alias("total_reviews"),
        F.avg(score).alias("avg_review_score"),
        F.count(score).alias("_scored"),
        F.count_if(score == 5).alias("_five"),
        F.count_if(score == 1).alias("_one"),
        F.count(F.lit(1)).alias("_rows"),
        F.count("review_comment_message").alias("_comments"),
        F.count_distinct("order_id").alias("_reviewed_orders"),
    )
    first = rows.groupBy("product_id", "order_id", "order_purchase_timestamp").agg(
        F.min("review_creation_date").alias("_first")
    )
    days = first.groupBy("product_id").agg(
        F.avg(calendar_days(F.col("_first"), F.col("order_purchase_timestamp"))).alias("avg_days_to_review")
    )
    orders = pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    out = stats.join(days, "product_id").join(orders, "product_id")
    out = out.select(
        "product_id", "total_reviews", "avg_review_score",
        _ratio(F.col("_five"), F.col("_scored")).alias("five_star_percent"),
        _ratio(F.col("_one"), F.col("_scored")).alias("one_star_percent"),
        _ratio(F.col("_reviewed_orders"), F.col("_orders")).alias("review_rate"),
        "avg_days_to_review",
        _ratio(F.col("_comments"), F.col("_rows")).alias("comment_rate"),
        product_sentiment(F.col("avg_review_score")).alias("product_sentiment"),
    )
    return _catalogue(m).join(out, "product_id", "left")


def product_pricing(m: Marketplace) -> DataFrame:
    """Lowest and highest sale price and the mean price per kilogram."""
    agg = m.items.groupBy("product_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg(F.col("price").cast("double")).alias("_avg"),
    )
    out = m.products.select("product_id", "product_weight_g").join(agg, "product_id", "left")
    w = F.col("product_weight_g")
    return out.select(
        "product_id", "min_price", "max_price",
        F.when(w > 0, F.col("_avg") / w.cast("double") * 1000).alias("price_per_kg"),
    )


def product_price_trend(m: Marketplace, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Mean price of the last ``days`` days over the overall mean price, minus 1."""
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    end = dt.datetime.combine(as_of, dt.time())
    ts = F.col("order_purchase_timestamp")
    price = F.col("price").cast("double")
    recent = (ts >= F.lit(start)) & (ts < F.lit(end))
    agg = sales(m).groupBy("product_id").agg(
        F.avg(F.when(recent, price)).alias("_recent"), F.avg(price).alias("_all")
    )
    out = _catalogue(m).join(agg, "product_id", "left")
    return out.select(
        "product_id", (F.col("_recent") / F.col("_all") - 1).alias("recent_vs_overall_price_trend")
    )


def product_monthly_trends(m: Marketplace) -> DataFrame:
    """Best and worst month, mean monthly units, volatility and month-on-month growth.

    Units are counted per (product, month) first; the zero-filled month range
    of each product is generated with ``sequence`` and the growth window runs
    over those few rows per product.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    per_month = sales(m).groupBy("product_id", month.alias("_m")).agg(F.count(F.lit(1)).alias("_u"))
    span = per_month.groupBy("product_id").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    grid = span.select(
        "product_id", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m")
    )
    filled = grid.join(per_month, ["product_id", "_m"], "left").withColumn(
        "_u", F.coalesce("_u", F.lit(0))
    )
    prev = F.lag("_u").over(Window.partitionBy("product_id").orderBy("_m"))
    filled = filled.withColumn("_g", F.when(prev > 0, F.col("_u") / prev - 1))
    label = F.date_format("_m", "yyyy-MM")
    agg = filled.groupBy("product_id").agg(
        F.min_by(label, F.struct((-F.col("_u")).alias("u"), F.col("_m"))).alias("best_selling_month"),
        F.min_by(label, F.struct(F.col("_u"), F.col("_m"))).alias("worst_selling_month"),
        F.avg("_u").alias("avg_monthly_units"),
        F.stddev_samp("_u").alias("sales_volatility"),
        F.max("_g").alias("max_monthly_growth"),
        F.min("_g").alias("min_monthly_growth"),
    )
    return _catalogue(m).join(agg, "product_id", "left")


def _units_revenue(m: Marketplace) -> DataFrame:
    agg = sales(m).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_units"), F.sum("price").alias("_revenue")
    )
    return m.products.select("product_id", "product_category_name").join(agg, "product_id", "left").select(
        "product_id", "product_category_name",
        F.coalesce("_units", F.lit(0)).alias("_units"),
        F.coalesce("_revenue", F.lit(0).cast("decimal(22,2)")).alias("_revenue"),
    )


def product_category_standing(m: Marketplace) -> DataFrame:
    """Rank and percentile of units and revenue within the category, and its size.

    Ranks come from counts per (category, distinct value), so a large
    category costs its number of distinct values, not its products.
    """
    base = _units_revenue(m)
    known = base.where(F.col("product_category_name").isNotNull())
    cat = ["product_category_name"]
    units = rank_counts(known, cat, "_units").select(
        *cat, "_units", F.col("_less").alias("_ul"), F.col("_greater").alias("_ug"), "_n"
    )
    revenue = rank_counts(known, cat, "_revenue").select(
        *cat, "_revenue", F.col("_less").alias("_rl"), F.col("_greater").alias("_rg")
    )
    ranked = known.join(units, cat + ["_units"]).join(revenue, cat + ["_revenue"])
    out = ranked.select(
        "product_id",
        (F.col("_ug") + 1).cast("int").alias("category_sales_rank"),
        (F.col("_rg") + 1).cast("int").alias("category_revenue_rank"),
        percentile_from_counts(F.col("_ul"), F.col("_n")).alias("category_sales_percentile"),
        percentile_from_counts(F.col("_rl"), F.col("_n")).alias("category_revenue_percentile"),
        F.col("_n").alias("category_size"),
    )
    return _catalogue(m).join(out, "product_id", "left")


def product_loyalty(m: Marketplace) -> DataFrame:
    """Share of buyers with two or more orders of it; share of its orders that were first orders."""
    po = person_orders(m).select("order_id", PERSON).join(order_history(m), "order_id")
    pairs = m.items.select("product_id", "order_id").distinct().join(po, "order_id")
    per_person = pairs.groupBy("product_id", PERSON).agg(F.count(F.lit(1)).alias("_o"))
    repeat = per_person.groupBy("product_id").agg(
        _ratio(F.count_if(F.col("_o") >= 2), F.count(F.lit(1))).alias("repeat_purchase_rate")
    )
    first = pairs.groupBy("product_id").agg(
        _ratio(F.count_if(F.col("order_sequence_number") == 1), F.count(F.lit(1))).alias(
            "new_customer_percent"
        )
    )
    return _catalogue(m).join(repeat, "product_id", "left").join(first, "product_id", "left")


def also_bought_products(m: Marketplace) -> DataFrame:
    """Pairs of products that some person bought both of, with shares and lift.

    Persons are known customers; how often or in which order they bought does
    not count. Every pair is listed once, the smaller id first.
    """
    bought = person_orders(m).select("order_id", PERSON).join(
        m.items.select("order_id", "product_id"), "order_id").select(PERSON, "product_id").distinct()
    bought = reliable_checkpoint(bought)
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = (
        bought.withColumnRenamed("product_id", "product_a").join(bought.withColumnRenamed("product_id", "product_b"), PERSON)
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("both_buyers"))
    )
    persons = bought.agg(F.count_distinct(PERSON)).scalar().cast("double")
    return (
        pairs.join(buyers.toDF("product_a", "buyers_a"), "product_a").join(buyers.toDF("product_b", "buyers_b"), "product_b")
        .select(
            "product_a", "product_b", "both_buyers", "buyers_a", "buyers_b",
            _ratio(F.col("both_buyers"), F.col("buyers_a")).alias("share_a_to_b"),
            _ratio(F.col("both_buyers"), F.col("buyers_b")).alias("share_b_to_a"),
            (F.col("both_buyers") * persons / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift"),
        )
    )


def product_relative_price(m: Marketplace) -> DataFrame:
    """Mean sale price over the mean unit price of the category."""
    price = F.col("price").cast("double")
    # One row per product before the join, so that a best-seller's items never meet in one task.
    per_product = m.items.groupBy("product_id").agg(
        F.avg(price).alias("_avg"), F.sum(price).alias("_sum"), F.count(F.lit(1)).alias("_cnt")
    ).join(m.products.select("product_id", "product_category_name"), "product_id")
    per_cat = (
        per_product.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg((F.sum("_sum") / F.sum("_cnt")).alias("_cat"))
    )
    out = per_product.join(per_cat, "product_category_name").select(
        "product_id", (F.col("_avg") / F.col("_cat")).alias("relative_category_price")
    )
    return _catalogue(m).join(out, "product_id", "left")


def product_delivery(m: Marketplace) -> DataFrame:
    """Delivery days, days against estimate, on-time and cancellation rates over its orders."""
    pairs = sales(m).select(
        "product_id", "order_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ).distinct()
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    agg = pairs.groupBy("product_id").agg(
        F.avg(calendar_days(delivered, F.col("order_purchase_timestamp"))).alias("avg_delivery_time"),
        F.avg(calendar_days(delivered, estimated)).alias("avg_delivery_vs_estimated"),
        _ratio(F.count_if(F.to_date(delivered) <= F.to_date(estimated)), F.count(F.lit(1))).alias(
            "on_time_delivery_rate"
        ),
        _ratio(F.count_if(F.col("order_status") == "canceled"), F.count(F.lit(1))).alias(
            "cancellation_rate"
        ),
    )
    return _catalogue(m).join(agg, "product_id", "left")


def category_monthly_sales(m: Marketplace) -> DataFrame:
    """Units and revenue per category and month, zero-filled from the category's
    first to last sale month, with month-on-month unit growth.

    Units are counted per (category, month) first, so the growth window runs
    over a few rows per category. NULL category is one group.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    rows = sales(m).select("product_id", "price", month.alias("_m")).join(
        m.products.select("product_id", "product_category_name"), "product_id"
    )
    cat = "product_category_name"
    per = rows.groupBy(cat, "_m").agg(F.count(F.lit(1)).alias("units"), F.sum("price").alias("_rev"))
    span = per.groupBy(cat).agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    grid = span.select(cat, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    filled = null_safe_join(grid, per, [cat, "_m"], "left").select(
        cat, "_m", F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("_rev", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"),
    )
    prev = F.lag("units").over(Window.partitionBy(cat).orderBy("_m"))
    return filled.select(
        cat, F.date_format("_m", "yyyy-MM").alias("month"), "units", "revenue",
        F.when(prev > 0, F.col("units") / prev - 1).alias("unit_growth"),
    )


def category_names_english(m: Marketplace) -> DataFrame:
    """English name and product count per category of the catalogue."""
    counts = (
        m.products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("product_count"))
    )
    return counts.join(m.translation, "product_category_name", "left").select(
        "product_category_name", "product_category_name_english", "product_count"
    )


PRODUCT_SUMMARY_COLUMNS = [
    "product_id", "product_category_name", "product_weight_g", "product_length_cm",
    "product_height_cm", "product_width_cm", "product_photos_qty", "product_volume_cm3",
    "total_orders", "total_units_sold", "first_order_date", "last_order_date",
    "product_lifetime_days", "total_revenue", "avg_price", "total_freight_value",
    "days_since_last_order", "sales_velocity", "daily_revenue", "unique_sellers_count",
    "top_seller_id", "top_seller_units", "top_seller_share", "seller_concentration_index",
    "seller_hhi", "unique_customers", "customer_states_count", "top_customer_state",
    "total_reviews", "avg_review_score", "five_star_percent", "one_star_percent", "review_rate",
    "avg_days_to_review", "comment_rate", "product_sentiment", "min_price", "max_price",
    "price_per_kg", "recent_vs_overall_price_trend", "best_selling_month", "worst_selling_month",
    "avg_monthly_units", "sales_volatility", "max_monthly_growth", "min_monthly_growth",
    "category_sales_rank", "category_revenue_rank", "category_sales_percentile",
    "category_revenue_percentile", "category_size", "repeat_purchase_rate",
    "new_customer_percent", "relative_category_price", "avg_delivery_time",
    "avg_delivery_vs_estimated", "on_time_delivery_rate", "cancellation_rate", "etl_timestamp",
]


def product_summary(
    m: Marketplace, as_of: dt.date = AS_OF, etl_timestamp: dt.datetime | None = None
) -> DataFrame:
    """The 59-column per-product summary of the whole catalogue."""
    etl = etl_timestamp or dt.datetime.now(dt.timezone.utc)
    m = m.materialized({"sales": join_orders, "person_orders": join_customers})
    dims = ["product_length_cm", "product_height_cm", "product_width_cm"]
    volume = F.col(dims[0]).cast("bigint") * F.col(dims[1]).cast("bigint") * F.col(dims[2]).cast("bigint")
    out = m.products.withColumn("product_volume_cm3", volume)
    blocks = [
        product_sales(m, as_of), product_seller_stats(m), product_customer_reach(m),
        product_reviews(m), product_pricing(m), product_price_trend(m, as_of),
        product_monthly_trends(m), product_category_standing(m), product_loyalty(m),
        product_relative_price(m), product_delivery(m),
    ]
    for block in blocks:
        out = out.join(block, "product_id", "left")
    return out.withColumn("etl_timestamp", F.lit(etl).cast("timestamp")).select(*PRODUCT_SUMMARY_COLUMNS)


def build_product_summary(
    m: Marketplace, target: str, as_of: dt.date = AS_OF, etl_timestamp: dt.datetime | None = None
) -> DataFrame:
    """Store the product summary as the current version under ``target`` and return the stored table.

    A build that fails leaves the previous version in place.
    """
    return replace_table(product_summary(m, as_of, etl_timestamp), target)


# Reference SQL (DuckDB dialect).

_SALES = """
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
    o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_delivered_customer_date,
    o.order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM order_items) i JOIN shop_orders o ON o.order_id = i.order_id
"""
_CAL = "date_diff('day', CAST({b} AS DATE), CAST({a} AS DATE))"

PRODUCT_SALES_SQL = f"""
WITH s AS ({_SALES}),
a AS (
  SELECT product_id, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_units_sold,
    CAST(MIN(order_purchase_timestamp) AS DATE) AS first_order_date,
    CAST(MAX(order_purchase_timestamp) AS DATE) AS last_order_date,
    SUM(price) AS rev, AVG(CAST(price AS DOUBLE)) AS avg_price, SUM(freight_value) AS fr
  FROM s GROUP BY 1
)
SELECT p.product_id, COALESCE(a.total_orders, 0) AS total_orders, COALESCE(a.total_units_sold, 0) AS total_units_sold,
  a.first_order_date, a.last_order_date,
  CAST(date_diff('day', a.first_order_date, a.last_order_date) AS INTEGER) AS product_lifetime_days,
  CAST(a.rev AS DECIMAL(22,2)) AS total_revenue, a.avg_price, CAST(a.fr AS DECIMAL(22,2)) AS total_freight_value,
  CAST(date_diff('day', a.last_order_date, DATE '2018-09-04') AS INTEGER) AS days_since_last_order,
  CASE WHEN date_diff('day', a.first_order_date, a.last_order_date) > 0
    THEN a.total_units_sold::DOUBLE / date_diff('day', a.first_order_date, a.last_order_date) END AS sales_velocity,
  CASE WHEN date_diff('day', a.first_order_date, a.last_order_date) > 0
    THEN a.rev::DOUBLE / date_diff('day', a.first_order_date, a.last_order_date) END AS daily_revenue
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

PRODUCT_SELLER_STATS_SQL = """
WITH u AS (SELECT product_id, seller_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1, 2),
a AS (
  SELECT product_id, COUNT(*) AS sellers, SUM(n) AS units, SUM(n * n) AS sq,
    ARG_MIN(seller_id, (-n, seller_id)) AS top_seller_id, MAX(n) AS top_seller_units
  FROM u GROUP BY 1
)
SELECT p.product_id, COALESCE(a.sellers, 0) AS unique_sellers_count, a.top_seller_id, a.top_seller_units,
  a.top_seller_units::DOUBLE / a.units AS top_seller_share, a.units::DOUBLE / a.sellers AS seller_concentration_index,
  a.sq::DOUBLE / (a.units * a.units) AS seller_hhi
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

PRODUCT_CUSTOMER_REACH_SQL = f"""
WITH b AS (
  SELECT DISTINCT s.product_id, c.customer_unique_id, c.customer_state
  FROM ({_SALES}) s JOIN customers c ON c.customer_id = s.customer_id
),
st AS (SELECT product_id, customer_state, COUNT(DISTINCT customer_unique_id) AS n FROM b
       WHERE customer_state IS NOT NULL GROUP BY 1, 2),
top AS (SELECT product_id, ARG_MIN(customer_state, (-n, customer_state)) AS top_customer_state FROM st GROUP BY 1),
r AS (SELECT product_id, COUNT(DISTINCT customer_unique_id) AS uc, COUNT(DISTINCT customer_state) AS sc FROM b GROUP BY 1)
SELECT p.product_id, COALESCE(r.uc, 0) AS unique_customers, COALESCE(r.sc, 0) AS customer_states_count,
  top.top_customer_state
FROM products p LEFT JOIN r ON r.product_id = p.product_id LEFT JOIN top ON top.product_id = p.product_id
"""

PRODUCT_REVIEWS_SQL = f"""
WITH pairs AS (SELECT DISTINCT product_id, order_id, order_purchase_timestamp FROM ({_SALES})),
rows AS (
  SELECT p.product_id, p.order_id, p.order_purchase_timestamp, r.review_id, r.review_score,
    r.review_comment_message, r.review_creation_date
  FROM pairs p JOIN (SELECT DISTINCT * FROM order_reviews) r ON r.order_id = p.order_id
),
fo AS (SELECT product_id, order_id, order_purchase_timestamp, MIN(review_creation_date) AS f FROM rows GROUP BY 1, 2, 3),
d AS (SELECT product_id, AVG({_CAL.format(a='f', b='order_purchase_timestamp')}) AS days, COUNT(*) AS ro FROM fo GROUP BY 1),
o AS (SELECT product_id, COUNT(*) AS orders FROM pairs GROUP BY 1),
s AS (
  SELECT product_id, COUNT(DISTINCT review_id) AS total_reviews, AVG(review_score) AS avg_review_score,
    COUNT(review_score) AS scored, COUNT(*) FILTER (WHERE review_score = 5) AS five,
    COUNT(*) FILTER (WHERE review_score = 1) AS one, COUNT(*) AS n, COUNT(review_comment_message) AS cm
  FROM rows GROUP BY 1
)
SELECT p.product_id, s.total_reviews, s.avg_review_score,
  CASE WHEN s.scored > 0 THEN s.five::DOUBLE / s.scored END AS five_star_percent,
  CASE WHEN s.scored > 0 THEN s.one::DOUBLE / s.scored END AS one_star_percent,
  d.ro::DOUBLE / o.orders AS review_rate, d.days AS avg_days_to_review, s.cm::DOUBLE / s.n AS comment_rate,
  CASE WHEN s.avg_review_score >= 4 THEN 'positive' WHEN s.avg_review_score >= 3 THEN 'neutral'
    WHEN s.avg_review_score IS NOT NULL THEN 'negative' END AS product_sentiment
FROM products p LEFT JOIN s ON s.product_id = p.product_id LEFT JOIN d ON d.product_id = p.product_id
LEFT JOIN o ON o.product_id = p.product_id AND s.product_id IS NOT NULL
"""

PRODUCT_PRICING_SQL = """
WITH a AS (SELECT product_id, MIN(price) AS min_price, MAX(price) AS max_price, AVG(CAST(price AS DOUBLE)) AS av
           FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT p.product_id, a.min_price, a.max_price,
  CASE WHEN p.product_weight_g > 0 THEN a.av / p.product_weight_g * 1000 END AS price_per_kg
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

PRODUCT_PRICE_TREND_SQL = f"""
WITH a AS (
  SELECT product_id,
    AVG(CAST(price AS DOUBLE)) FILTER (WHERE order_purchase_timestamp >= TIMESTAMP '2018-06-06 00:00:00'
      AND order_purchase_timestamp < TIMESTAMP '2018-09-04 00:00:00') AS recent,
    AVG(CAST(price AS DOUBLE)) AS overall
  FROM ({_SALES}) GROUP BY 1
)
SELECT p.product_id, a.recent / a.overall - 1 AS recent_vs_overall_price_trend
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

PRODUCT_MONTHLY_TRENDS_SQL = f"""
WITH pm AS (
  SELECT product_id, date_trunc('month', order_purchase_timestamp)::DATE AS m, COUNT(*) AS u
  FROM ({_SALES}) GROUP BY 1, 2
),
span AS (SELECT product_id, MIN(m) AS lo, MAX(m) AS hi FROM pm GROUP BY 1),
grid AS (SELECT product_id, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM span),
f AS (
  SELECT g.product_id, g.m, COALESCE(pm.u, 0) AS u FROM grid g LEFT JOIN pm USING (product_id, m)
),
gr AS (
  SELECT *, CASE WHEN LAG(u) OVER (PARTITION BY product_id ORDER BY m) > 0
    THEN u::DOUBLE / LAG(u) OVER (PARTITION BY product_id ORDER BY m) - 1 END AS g FROM f
),
a AS (
  SELECT product_id, strftime(ARG_MIN(m, (-u, m)), '%Y-%m') AS best_selling_month,
    strftime(ARG_MIN(m, (u, m)), '%Y-%m') AS worst_selling_month,
    AVG(u) AS avg_monthly_units, STDDEV_SAMP(u) AS sales_volatility, MAX(g) AS max_monthly_growth,
    MIN(g) AS min_monthly_growth
  FROM gr GROUP BY 1
)
SELECT p.product_id, a.best_selling_month, a.worst_selling_month, a.avg_monthly_units, a.sales_volatility,
  a.max_monthly_growth, a.min_monthly_growth
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

PRODUCT_CATEGORY_STANDING_SQL = f"""
WITH a AS (SELECT product_id, COUNT(*) AS u, SUM(price) AS r FROM ({_SALES}) GROUP BY 1),
b AS (
  SELECT p.product_id, p.product_category_name AS c, COALESCE(a.u, 0) AS u, COALESCE(a.r, 0) AS r
  FROM products p LEFT JOIN a ON a.product_id = p.product_id
),
k AS (
  SELECT product_id,
    CAST(RANK() OVER (PARTITION BY c ORDER BY u DESC) AS INTEGER) AS category_sales_rank,
    CAST(RANK() OVER (PARTITION BY c ORDER BY r DESC) AS INTEGER) AS category_revenue_rank,
    PERCENT_RANK() OVER (PARTITION BY c ORDER BY u) AS category_sales_percentile,
    PERCENT_RANK() OVER (PARTITION BY c ORDER BY r) AS category_revenue_percentile,
    COUNT(*) OVER (PARTITION BY c) AS category_size
  FROM b WHERE c IS NOT NULL
)
SELECT p.product_id, k.category_sales_rank, k.category_revenue_rank, k.category_sales_percentile,
  k.category_revenue_percentile, k.category_size
FROM products p LEFT JOIN k ON k.product_id = p.product_id
"""

PRODUCT_LOYALTY_SQL = """
WITH po AS (
  SELECT o.order_id, c.customer_unique_id,
    RANK() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp) AS seq
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
),
pairs AS (SELECT DISTINCT i.product_id, i.order_id, po.customer_unique_id, po.seq
          FROM order_items i JOIN po ON po.order_id = i.order_id),
pp AS (SELECT product_id, customer_unique_id, COUNT(*) AS n FROM pairs GROUP BY 1, 2),
r AS (SELECT product_id, (COUNT(*) FILTER (WHERE n >= 2))::DOUBLE / COUNT(*) AS repeat_purchase_rate FROM pp GROUP BY 1),
f AS (SELECT product_id, (COUNT(*) FILTER (WHERE seq = 1))::DOUBLE / COUNT(*) AS new_customer_percent FROM pairs GROUP BY 1)
SELECT p.product_id, r.repeat_purchase_rate, f.new_customer_percent
FROM products p LEFT JOIN r ON r.product_id = p.product_id LEFT JOIN f ON f.product_id = p.product_id
"""

PRODUCT_RELATIVE_PRICE_SQL = """
WITH it AS (
  SELECT i.product_id, p.product_category_name AS c, CAST(i.price AS DOUBLE) AS price
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON p.product_id = i.product_id
),
cm AS (SELECT c, AVG(price) AS cat_avg FROM it WHERE c IS NOT NULL GROUP BY 1),
pm AS (SELECT product_id, c, AVG(price) AS av FROM it GROUP BY 1, 2)
SELECT p.product_id, pm.av / cm.cat_avg AS relative_category_price
FROM products p LEFT JOIN pm ON pm.product_id = p.product_id LEFT JOIN cm ON cm.c = pm.c
"""

PRODUCT_DELIVERY_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT product_id, order_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
    order_estimated_delivery_date FROM ({_SALES})
),
a AS (
  SELECT product_id,
    AVG({_CAL.format(a='order_delivered_customer_date', b='order_purchase_timestamp')}) AS avg_delivery_time,
    AVG({_CAL.format(a='order_delivered_customer_date', b='order_estimated_delivery_date')}) AS avg_delivery_vs_estimated,
    (COUNT(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE)))::DOUBLE
      / COUNT(*) AS on_time_delivery_rate,
    (COUNT(*) FILTER (WHERE order_status = 'canceled'))::DOUBLE / COUNT(*) AS cancellation_rate
  FROM pairs GROUP BY 1
)
SELECT p.product_id, a.avg_delivery_time, a.avg_delivery_vs_estimated, a.on_time_delivery_rate, a.cancellation_rate
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH s AS (
  SELECT p.product_category_name AS c, date_trunc('month', x.order_purchase_timestamp)::DATE AS m, x.price
  FROM ({_SALES}) x JOIN products p ON p.product_id = x.product_id
),
per AS (SELECT c, m, COUNT(*) AS units, SUM(price) AS rev FROM s GROUP BY 1, 2),
span AS (SELECT c, MIN(m) AS lo, MAX(m) AS hi FROM per GROUP BY 1),
grid AS (SELECT c, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS m FROM span),
f AS (
  SELECT g.c, g.m, COALESCE(per.units, 0) AS units, CAST(COALESCE(per.rev, 0) AS DECIMAL(22,2)) AS revenue
  FROM grid g LEFT JOIN per ON per.c IS NOT DISTINCT FROM g.c AND per.m = g.m
)
SELECT c AS product_category_name, strftime(m, '%Y-%m') AS month, units, revenue,
  CASE WHEN LAG(units) OVER (PARTITION BY c ORDER BY m) > 0
    THEN units::DOUBLE / LAG(units) OVER (PARTITION BY c ORDER BY m) - 1 END AS unit_growth
FROM f
"""

CATEGORY_NAMES_ENGLISH_SQL = """
SELECT p.product_category_name, t.product_category_name_english, COUNT(*) AS product_count
FROM products p LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
WHERE p.product_category_name IS NOT NULL
GROUP BY 1, 2
"""

ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT customer_unique_id AS person, product_id
           FROM customers JOIN shop_orders USING (customer_id) JOIN order_items USING (order_id)),
n AS (SELECT product_id, COUNT(*) AS buyers FROM b GROUP BY 1),
pairs AS (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS c
          FROM b x JOIN b y ON x.person = y.person AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT a, pairs.b, c, na.buyers, nb.buyers, c / na.buyers, c / nb.buyers,
  CAST(c AS DOUBLE) * (SELECT COUNT(DISTINCT person) FROM b) / (na.buyers * nb.buyers)
FROM pairs JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = pairs.b
"""
