"""Marketplace tables from CSV files, and stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.sources.csv import write_csv
from mercato.sources.ingest import ingest_marketplace_tables
from mercato.sources.tables import MARKETPLACE_TABLES, SCHEMAS, load_marketplace, load_table
from mercato.sources.versions import Versions, content_key, read_table, replace_table
from tests.frames import item, marketplace


def test_csv_tables_load_like_parquet(spark, odd, workdir):
    source = os.path.join(workdir, "csv")
    for name in MARKETPLACE_TABLES:
        write_csv(load_table(spark, odd, name), os.path.join(source, f"{name}.csv"))
    want = ingest_marketplace_tables(spark, odd, os.path.join(workdir, "a")).collect()
    got = ingest_marketplace_tables(spark, source, os.path.join(workdir, "b"), "csv").collect()
    assert sorted(r[:-1] for r in got) == sorted(map(tuple, want))
    for row in got:
        clean = spark.read.parquet(os.path.join(workdir, "a", "clean", row["table_name"]))
        texts = [c for c, kind in clean.dtypes if kind == "string"]
        assert row["text_characters"] == sum(len(v) for r in clean.select(texts).collect() for v in r if v is not None)
    orders, stored = load_marketplace(spark, source, "csv").orders, load_marketplace(spark, odd).orders
    assert orders.exceptAll(stored).isEmpty() and stored.exceptAll(orders).isEmpty()


def test_csv_texts_return_unchanged_and_unfit_values_are_rejected(spark, workdir):
    source, target = os.path.join(workdir, "csv"), os.path.join(workdir, "out")
    for name in MARKETPLACE_TABLES:
        write_csv(spark.createDataFrame([], SCHEMAS[name]), os.path.join(source, f"{name}.csv"))
    # Made up for the test: every character that a CSV reader may change.
    text = ' two\r\nlines\n\t"quoted", \\back\\ \u00a0ação 😀\\ '
    rows = [("r1", "o1", "5", text), ("r2", "o1", "five", "x"), ("r3", "o1", "", ""), ("r4", "o1", "9", "x")]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, review_score string, title string").selectExpr(
        "*", "title as message", "'2018-01-02 00:00:00' as created", "'2018-01-02 00:00:00' as answered")
    write_csv(reviews, os.path.join(source, "order_reviews.csv"))
    report = ingest_marketplace_tables(spark, source, target, "csv").where("table_name = 'order_reviews'").first()
    assert report[1:] == (4, 2, 0, 2, 2, 2 * len(text) + 8)
    clean = {r["review_id"]: r for r in spark.read.parquet(f"{target}/clean/order_reviews").collect()}
    assert clean["r1"]["review_comment_message"] == text and clean["r3"]["review_comment_message"] is None
    reasons = {r["review_id"]: r["reject_reason"] for r in spark.read.parquet(f"{target}/quarantine/order_reviews").collect()}
    assert reasons == {"r2": "review_score is no int: five", "r4": "review_score out of range"}


def test_a_failed_build_leaves_the_stored_table(spark, workdir):
    assert Versions(spark, workdir).current() is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, workdir)
    assert replace_table(spark.range(5), workdir).count() == 5
    # Some tasks succeed before one fails.
    broken = spark.range(0, 100, 1, 10).select(F.when(F.col("id") == 99, F.raise_error("made up")).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, workdir)
    assert read_table(spark, workdir).count() == 5
    # A table can be rebuilt from itself.
    assert replace_table(read_table(spark, workdir).where("id > 1"), workdir).count() == read_table(spark, workdir).count() == 3


def test_versions_know_what_they_were_built_from(spark, workdir):
    rows = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    key = content_key(rows)
    assert key == content_key(rows.repartition(3).orderBy("v"))
    assert key not in {content_key(rows.distinct()), content_key(rows.fillna("b")), content_key(rows.limit(0)), content_key(rows, rows)}
    versions = Versions(spark, workdir)
    folder = versions.add(rows.write.parquet, key)
    assert versions.current(key) == versions.current() == folder and versions.current(content_key(rows.limit(1))) is None


def test_only_whole_copies_count_once(spark):
    rows = [item("o1", 1, "x", "s", 10), item("o1", 1, "x", "s", 10), item("o1", 1, "x", "s", 20)]
    assert sorted(float(r["price"]) for r in marketplace(spark, order_items=rows).items.collect()) == [10, 20]
