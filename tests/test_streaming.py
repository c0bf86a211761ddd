"""Streaming counters and incremental stores on small made-up batches."""

import os

import pytest

from mercato.plans.customers import customer_summary
from mercato.plans.orders import order_summary
from mercato.sources.tables import SCHEMAS
from mercato.streaming import counters
from tests.frames import  order


def test_order_counts_survive_late_and_repeated_rows(spark, workdir):
    batches = [
        [order("o1", "c1", "2018-01-02 10:00:00"), order("o2", "c1", "2018-01-02 11:00:00")],
        [order("o3", "c1", "2018-01-03 10:00:00", status="shipped")],
        [order("o0", "c1", "2017-12-31 10:00:00"), order("o1", "c1", "2018-01-02 10:00:00")],
    ]
    src = os.path.join(workdir, "in")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["shop_orders"]).coalesce(1).write.parquet(os.path.join(src, f"b{i}"))
    ck, out = os.path.join(workdir, "ck"), os.path.join(workdir, "out")
    got = counters.streaming_order_status_counts(spark, os.path.join(src, "*"), ck, out)
    rows = sorted((str(r["purchase_date"]), r["order_status"], r["order_count"]) for r in got.collect())
    assert rows == [("2017-12-31", "delivered", 1), ("2018-01-02", "delivered", 2), ("2018-01-03", "shipped", 1)]
    # A restart with nothing new keeps the same result.
    again = counters.streaming_order_status_counts(spark, os.path.join(src, "*"), ck, out)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())
