"""Reading the corpus tables and storing intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import scratch_path

#: Letters that count as equal when texts are compared; others stay as they are.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: A word, wherever words are counted: a run without space or \x09 to \x0D.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The table ``documents`` of the folder ``base``."""
    return spark.read.parquet(os.path.join(base, "documents.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared scratch folder and read back.

    Later steps that use it twice agree on its rows, and none is computed
    again when an executor is lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
