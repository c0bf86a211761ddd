"""Reproducible hash-ordered splits and samples.

Rows are ordered by the MD5 digest of their key text plus a seed, so every
run, engine and partitioning picks the same rows. Exact sizes come from a
distributed global row number, not from a single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.ranking import global_row_number


def seeded_md5(parts: list[Column], seed: str) -> Column:
    """Lower-case hex MD5 of the parts concatenated with nothing between, then ``seed``."""
    return F.md5(F.concat(*parts, F.lit(seed)))


def hash_split(keys: DataFrame, key: str, test: float = 0.2, seed: str = "42") -> DataFrame:
    """Assign each distinct ``key`` to 'train' or 'test'.

    Keys are sorted by (md5(key || seed), key); the first floor(test * m) are
    the test keys. Returns ``key, split``.
    """
    distinct = keys.select(key).distinct().withColumn("_h", seeded_md5([F.col(key).cast("string")], seed))
    numbered = global_row_number(distinct, [F.col("_h").asc(), F.col(key).asc()], "_rn")
    m = numbered.agg(F.count(F.lit(1)))
    cut = F.floor(F.lit(test) * m.scalar())
    return numbered.select(key, F.when(F.col("_rn") <= cut, "test").otherwise("train").alias("split"))


def sample_exact(df: DataFrame, key_cols: list[str], n: int, seed: str = "42") -> DataFrame:
    """Exactly ``n`` rows (or all, if fewer), the first by (md5(keys || seed), keys).

    A top-k over the hash: Spark keeps ``n`` rows per task and merges them,
    so no task ever holds more than ``n`` candidates per partition.
    """
    h = seeded_md5([F.col(c).cast("string") for c in key_cols], seed)
    return (
        df.withColumn("_h", h)
        .orderBy(F.col("_h").asc(), *[F.col(c).asc() for c in key_cols])
        .limit(n)
        .drop("_h")
    )


def about_n(df: DataFrame, keys: list[str], n: int, total: int) -> DataFrame:
    """All ``total`` rows, or about ``n`` of them where there are more, chosen by a hash of ``keys``.

    Needs no sort; the same rows are chosen in every run.
    """
    if total <= n:
        return df
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) < int((1 << 30) * n / total))
