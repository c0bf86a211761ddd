"""Running counters over tables read as streams.

Each job de-duplicates rows by key in the streaming state store (so a row
delivered twice counts once, however far apart), joins static dimension
tables where needed, and keeps a small result table current. The result is
written with ``foreachBatch`` in complete mode: every micro-batch rewrites
the whole (small, bounded by dates x statuses or by states) result, which
makes a replayed batch harmless. Progress lives in the checkpoint folder, so
a restarted query resumes where it stopped without losing or double
counting rows.

No watermark is used on purpose: late rows must still count in their own
date however late they arrive, so the de-duplication state holds every key
seen. For very large streams use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercato.session import ship_package
from mercato.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir`` with ``table``'s schema.

    A micro-batch takes all new files, or ``files_per_trigger`` of them at most.
    """
    schema: StructType = SCHEMAS[table]
    stream = spark.readStream.schema(schema)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(source_dir)


def run_complete(agg: DataFrame, checkpoint: str, target: str, finish=None) -> DataFrame:
    """Run an aggregating stream over all available input, keeping ``target`` current.

    ``finish`` turns the complete aggregate of a micro-batch into the stored
    rows. Returns the stored table.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(target)

    query = (
        agg.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return agg.sparkSession.read.parquet(target)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per (purchase date, status) of a stream of order rows."""
    unique = orders.dropDuplicates(["order_id"])
    return unique.groupBy(
        F.to_date("order_purchase_timestamp").alias("purchase_date"), "order_status"
    ).agg(F.count(F.lit(1)).alias("order_count"))


def streaming_order_status_counts(spark: SparkSession, source_dir: str, checkpoint: str, target: str) -> DataFrame:
    """Keep ``target`` equal to the order counts per date and status of the streamed orders."""
    return run_complete(order_status_counts(read_stream(spark, source_dir, "shop_orders")), checkpoint, target)


def daily_revenue(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and paid orders per purchase date from a payment stream.

    Two de-duplications share the stream: payment rows by
    ``(order_id, payment_sequential)`` feed the revenue, and first payments
    by ``order_id`` count the paid orders, so no distinct aggregate is needed.
    """
    rows = payments.dropDuplicates(["order_id", "payment_sequential"]).select(
        "order_id", "payment_value", F.lit(0).alias("_first")
    )
    firsts = payments.dropDuplicates(["order_id"]).select(
        "order_id", F.lit(0).cast("decimal(12,2)").alias("payment_value"), F.lit(1).alias("_first")
    )
    dates = orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    joined = rows.unionByName(firsts).join(dates, "order_id")
    return joined.groupBy("purchase_date").agg(
        F.sum("payment_value").cast("decimal(22,2)").alias("revenue"),
        F.sum("_first").cast("bigint").alias("paid_orders"),
    )


def streaming_daily_revenue(
    spark: SparkSession, source_dir: str, orders: DataFrame, checkpoint: str, target: str
) -> DataFrame:
    """Keep ``target`` equal to revenue and paid orders per purchase date of the streamed payments."""
    agg = daily_revenue(read_stream(spark, source_dir, "order_payments"), orders)
    return run_complete(agg, checkpoint, target)


def delivery_delays(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered and late orders per customer state from a stream of orders."""
    unique = orders.dropDuplicates(["order_id"]).join(
        customers.select("customer_id", "customer_state"), "customer_id"
    )
    delivered = F.col("order_delivered_customer_date").isNotNull()
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return unique.groupBy("customer_state").agg(
        F.count_if(delivered).alias("delivered_orders"), F.count_if(delivered & late).alias("late_orders")
    )


def _with_late_share(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("delivered_orders") > 0).withColumn(
        "late_share", F.col("late_orders") / F.col("delivered_orders")
    )


def streaming_delivery_delays(
    spark: SparkSession, source_dir: str, customers: DataFrame, checkpoint: str, target: str
) -> DataFrame:
    """Keep ``target`` equal to delivered and late order counts per state of the streamed orders."""
    agg = delivery_delays(read_stream(spark, source_dir, "shop_orders"), customers)
    return run_complete(agg, checkpoint, target, _with_late_share)


def streaming_review_sentiment(
    spark: SparkSession, source_dir: str, models: str, checkpoint: str, target: str
) -> DataFrame:
    """Score streamed reviews with the logistic pipeline kept in ``models`` (loaded once).

    Rows are de-duplicated by ``(review_id, order_id)`` and appended to a
    Parquet sink, whose commit log and the checkpoint make the output
    exactly-once across restarts.
    """
    from mercato.plans.sentiment import load_pipeline, score_reviews

    ship_package(spark)
    pipeline = load_pipeline(spark, models)
    reviews = read_stream(spark, source_dir, "order_reviews").dropDuplicates(["review_id", "order_id"])
    scored = score_reviews(reviews, pipeline).select("review_id", "order_id", "predicted_sentiment", "confidence")
    query = (
        scored.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        .option("path", target).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(target)


# Reference SQL (DuckDB dialect): the batch result each stream must reach.

STREAMING_ORDER_STATUS_COUNTS_SQL = """
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status, COUNT(DISTINCT order_id) AS order_count
FROM shop_orders GROUP BY 1, 2
"""

STREAMING_DAILY_REVENUE_SQL = """
SELECT CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
  CAST(SUM(p.payment_value) AS DECIMAL(22,2)) AS revenue, COUNT(DISTINCT p.order_id) AS paid_orders
FROM (SELECT DISTINCT * FROM order_payments) p JOIN shop_orders o ON o.order_id = p.order_id
GROUP BY 1
"""

STREAMING_DELIVERY_DELAYS_SQL = """
WITH d AS (
  SELECT c.customer_state,
    COUNT(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL) AS delivered_orders,
    COUNT(DISTINCT o.order_id) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL
      AND CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)) AS late_orders
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
  GROUP BY 1
)
SELECT customer_state, delivered_orders, late_orders, late_orders::DOUBLE / delivered_orders AS late_share
FROM d WHERE delivered_orders > 0
"""
