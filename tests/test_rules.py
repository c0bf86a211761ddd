"""Hand-built cases for thresholds, grains and tie rules of the summaries."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators.ranking import exact_ntile, ntile_by_limits
from mercato.plans import business, customers, orders, products
from tests.frames import customer, item, marketplace, order, payment, product, review, seller


def as_dict(df, key):
    return {r[key]: r for r in df.collect()}


def test_fan_out_is_not_multiplied(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1")],
        shop_orders=[order("o1", "c1", "2018-01-02 10:00:00", delivered="2018-01-10 10:00:00")],
        order_items=[item("o1", 1, "x", "s1", 10), item("o1", 2, "y", "s1", 20)],
        order_payments=[payment("o1", 1, "credit_card", 25), payment("o1", 2, "voucher", 5)],
        order_reviews=[review("r1", "o1", 5)],
        products=[product("x", "cat_a"), product("y", "cat_b")],
        sellers=[seller("s1")],
    )
    row = customers.customer_summary(m).collect()[0]
    assert float(row["total_spend"]) == 30.0
    assert row["total_orders"] == 1 and row["delivered_orders"] == 1
    assert row["total_reviews"] == 1
    assert sorted((c["product_category_name"], c["category_count"]) for c in row["top_categories"]) == [
        ("cat_a", 1), ("cat_b", 1)]


def test_moved_customer_is_one_person(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1", city="Old", state="RJ"), customer("c2", "p1", city="New", state="MG")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00"), order("o2", "c2", "2018-01-11 09:00:00")],
    )
    row = customers.customer_summary(m).collect()[0]
    assert (row["customer_city"], row["customer_state"]) == ("New", "MG")
    assert row["avg_days_between_orders"] == 10.0
    hist = as_dict(orders.order_history(m), "order_id")
    assert not hist["o1"]["is_repeat_order"] and hist["o2"]["is_repeat_order"]


def test_two_units_of_one_seller_are_not_a_repeat(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00"), order("o2", "c1", "2018-02-01 10:00:00")],
        order_items=[item("o1", 1, "x", "s1", 10), item("o1", 2, "x", "s1", 10), item("o2", 1, "x", "s1", 10)],
    )
    flags = as_dict(orders.repeat_seller_purchase(m), "order_id")
    assert flags["o1"]["is_repeat_seller_purchase"] is False
    assert flags["o2"]["is_repeat_seller_purchase"] is True


def test_childless_order_keeps_nulls(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00")],
        products=[product("unsold")],
    )
    row = orders.order_summary(m).collect()[0]
    assert row["total_items"] is None and row["payment_count"] is None and row["total_reviews"] is None
    assert row["order_value_category"] == "low"
    prod = products.product_summary(m).collect()[0]
    assert prod["total_orders"] == 0 and prod["total_units_sold"] == 0 and prod["avg_price"] is None


def test_spend_and_order_value_limits(spark):
    amounts = {"o1": 99.99, "o2": 100, "o3": 500, "o4": 1000}
    m = marketplace(
        spark,
        customers=[customer(f"c{i}", f"p{i}") for i in range(1, 5)],
        shop_orders=[order(o, f"c{o[1]}", "2018-01-01 10:00:00") for o in amounts],
        order_payments=[payment(o, 1, "boleto", v) for o, v in amounts.items()],
        order_items=[item("o1", 1, "x", "s", 99.99), item("o2", 1, "x", "s", 100), item("o3", 1, "x", "s", 299.99),
                     item("o4", 1, "x", "s", 300)],
    )
    seg = as_dict(business.spend_segments(m), "customer_id")
    assert [seg[f"c{i}"]["customer_segment"] for i in range(1, 5)] == [
        "Very Low Value", "Low Value", "Medium Value", "High Value"]
    band = as_dict(orders.order_business_categories(m), "order_id")
    assert [band[o]["order_value_category"] for o in ("o1", "o2", "o3", "o4")] == ["low", "medium", "medium", "high"]


def test_cities_above_average(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1", city="A"), customer("c2", "p2", city="B"), customer("c3", "p3", city="C")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00"), order("o2", "c2", "2018-01-01 10:00:00")]
        + [order(f"o3{i}", "c3", "2018-01-01 10:00:00") for i in range(4)],
    )
    assert [r["customer_city"] for r in business.cities_above_average(m).collect()] == ["C"]


def test_score_means_4_and_2_5(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1"), customer("c2", "p2")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00"), order("o2", "c2", "2018-01-01 10:00:00")],
        order_items=[item("o1", 1, "x", "s", 10), item("o2", 1, "y", "s", 10)],
        products=[product("x"), product("y")],
        order_reviews=[review("r1", "o1", 3), review("r2", "o1", 5), review("r3", "o2", 2), review("r4", "o2", 3)],
    )
    cust = as_dict(customers.customer_review_behavior(m), "customer_unique_id")
    rev = as_dict(orders.order_review_rollup(m), "order_id")
    prod = as_dict(products.product_reviews(m), "product_id")
    assert (cust["p1"]["customer_sentiment"], rev["o1"]["customer_satisfaction_category"],
            prod["x"]["product_sentiment"]) == ("Neutral", "satisfied", "positive")
    assert (cust["p2"]["customer_sentiment"], rev["o2"]["customer_satisfaction_category"],
            prod["y"]["product_sentiment"]) == ("Negative", "neutral", "negative")


def test_day_meanings_and_due_day(spark):
    from mercato.functions.dates import calendar_days, elapsed_days, fractional_days

    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1))], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(calendar_days(F.col("b"), F.col("a")).alias("c"), elapsed_days(F.col("b"), F.col("a")).alias("e"),
                    fractional_days(F.col("b"), F.col("a")).alias("f")).collect()[0]
    assert (row["c"], row["e"]) == (1, 0) and abs(row["f"] - 1 / 12) < 1e-12
    m = marketplace(
        spark,
        customers=[customer("c1", "p1")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00", delivered="2018-01-20 10:00:00", estimated="2018-01-20",
                           carrier="2018-01-03 10:00:00")],
        order_items=[item("o1", 1, "x", "s", 10)], products=[product("x")], sellers=[seller("s")],
    )
    from mercato.plans.delivery import delivery_labels

    assert orders.order_delivery_metrics(m).collect()[0]["is_delivered_on_time"] is True
    assert delivery_labels(m).collect()[0]["is_delayed"] == 1


def test_exact_ntile_buckets(spark):
    for n, want in [(7, [1, 1, 2, 2, 3, 4, 5]), (3, [1, 2, 3])]:
        df = spark.createDataFrame([(i,) for i in range(n)], "v int")
        got = [r["b"] for r in exact_ntile(df, [F.col("v").asc()], 5, "b").orderBy("v").collect()]
        assert got == want


def test_ntile_by_limits_equals_window_ntile(spark):
    """Ties across limits, keys with a common beginning, fewer rows than buckets, one row, none."""
    from pyspark.sql import Window

    for n, spread in [(997, 3), (500, 1), (100, 100), (3, 2), (1, 1), (0, 1)]:
        df = spark.range(n).select(
            (F.xxhash64("id") % spread).alias("v"),
            F.when(F.col("id") > 0, F.concat(F.lit("ab") if spread == 3 else F.lit(""), F.sha1(F.col("id").cast("string")))).alias("key"))
        ours = ntile_by_limits(df, F.col("v"), "key", 5, "ours")
        ref = ours.withColumn("ref", F.ntile(5).over(Window.orderBy("v", "key")))
        assert ref.count() == n and ref.where("ours <> ref").count() == 0


def test_exact_ntile_equals_window_ntile(spark):
    from pyspark.sql import Window

    df = spark.range(0, 1234).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k"))
    ours = exact_ntile(df, [F.col("v").desc(), F.col("k").asc()], 5, "ours")
    ref = ours.withColumn("ref", F.ntile(5).over(Window.orderBy(F.col("v").desc(), F.col("k").asc())))
    assert ref.where(F.col("ours") != F.col("ref")).count() == 0


def test_rfm_segment_rules(spark):
    df = spark.createDataFrame(
        [(s, int(s[0]), int(s[1]), int(s[2])) for s in ["555", "545", "511", "211", "111", "333"]],
        "rfm_score string, recency_score int, frequency_score int, monetary_score int",
    )
    got = [r["customer_segment"] for r in customers.with_rfm_segment(df).collect()]
    assert got == ["Champions", "Promising", "Recent Customers", "At Risk", "Lost", "Other"]


def test_zero_weight_and_one_sale_day(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00", delivered="2018-01-05 10:00:00",
                           carrier="2018-01-02 10:00:00")],
        order_items=[item("o1", 1, "x", "s", 10)], products=[product("x", weight=0)], sellers=[seller("s")],
    )
    assert products.product_pricing(m).collect()[0]["price_per_kg"] is None
    assert products.product_sales(m).collect()[0]["sales_velocity"] is None
    from mercato.plans.delivery import delivery_features

    assert delivery_features(m).collect()[0]["price_per_weight"] == 100.0


def test_summary_keys_unique_and_reconcile(spark, tiny):
    from mercato.sources.tables import load_marketplace

    m = load_marketplace(spark, tiny)
    cs = customers.customer_summary(m)
    assert cs.count() == cs.select("customer_unique_id").distinct().count()
    os_ = orders.order_summary(m)
    assert os_.count() == os_.select("order_id").distinct().count()
    ps = products.product_summary(m)
    assert ps.count() == m.products.count()
    paid_known = business.order_payment_totals(m).join(orders.person_orders(m).select("order_id"), "order_id")
    total = paid_known.agg(F.sum("paid")).first()[0]
    assert cs.agg(F.sum("total_spend")).first()[0] == total
    assert os_.agg(F.sum("total_payment_amount")).first()[0] == total


def test_rank_counts_spread_a_hot_group(spark):
    from pyspark.sql import Window

    from mercato.operators.ranking import with_rank_counts

    # One group holds most rows; values repeat so ties cross partition bounds.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).when(F.col("id") % 10 == 8, F.lit(None)).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 7).cast("string"))).alias("g"),
        (F.col("id") * 37 % 611).alias("v"),
    )
    got = with_rank_counts(df, ["g"], "v")
    w = Window.partitionBy("g").orderBy("v")
    ref = got.withColumn("rk", F.rank().over(w)).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    assert ref.where((F.col("_less") + 1 != F.col("rk")) | (F.col("_n") != F.col("n"))).count() == 0
    rev = ref.withColumn("rd", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert rev.where(F.col("_greater") + 1 != F.col("rd")).count() == 0


def test_cities_above_average_per_customer_level(spark):
    m = marketplace(
        spark,
        customers=[customer("c1", "p1", city="A"), customer("c2", "p2", city="A"), customer("c3", "p3", city="B")],
        shop_orders=[order("o1", "c1", "2018-01-01 10:00:00"), order("o2", "c2", "2018-01-01 10:00:00"),
                     order("o3", "c3", "2018-01-01 10:00:00"), order("o4", "c3", "2018-01-02 10:00:00")],
    )
    assert sorted(r["customer_city"] for r in business.cities_above_average(m).collect()) == ["A", "B"]
    assert [r["customer_city"] for r in business.cities_above_average(m, level="customer").collect()] == ["B"]


def test_summaries_survive_repartitioning_and_rates_are_fractions(spark, tiny):
    from mercato.sources.tables import load_marketplace

    def build(parts):
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            m = load_marketplace(spark, tiny)
            return sorted(map(tuple, customers.customer_summary(m).drop("etl_timestamp").collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)

    assert build(3) == build(11)
    cs = customers.customer_summary(load_marketplace(spark, tiny))
    for col in ("cancellation_rate", "five_star_percent", "one_star_percent",
                "on_time_delivery_rate", "same_state_purchase_percent"):
        bad = cs.where((F.col(col) < 0) | (F.col(col) > 1)).count()
        assert bad == 0, col


def test_materialized_inputs_give_the_same_summary(spark, tiny):
    from mercato.sources.tables import load_marketplace

    m = load_marketplace(spark, tiny)
    stored = m.materialized({"person_orders": orders.join_customers})
    assert "person_orders" in stored.memo
    a = sorted(map(tuple, orders.order_history(stored).collect()))
    b = sorted(map(tuple, orders.order_history(m).collect()))
    assert a == b


def test_medians_of_even_odd_and_missing_values(spark):
    from mercato.plans.delivery import exact_medians

    df = spark.createDataFrame([(1, 5, None), (2, 5, None), (3, 1, None), (4, None, None)], "a int, b int, c double")
    assert exact_medians(df, ["a", "b", "c"]) == {"a": 2.5, "b": 5.0, "c": 0.0}


def test_a_second_build_replaces_the_first(spark, tiny):
    from mercato import jobs

    first = {r["etl_timestamp"] for r in jobs.build_order_summary(spark, tiny).select("etl_timestamp").distinct().collect()}
    again = jobs.build_order_summary(spark, tiny)
    assert {r["etl_timestamp"] for r in again.select("etl_timestamp").distinct().collect()}.isdisjoint(first)
    assert again.count() == again.select("order_id").distinct().count()
