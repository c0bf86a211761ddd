"""Exact ranks, percentiles and quantile buckets that stay distributed.

A window over a whole table, or over a few huge groups, runs in one task.
These operators avoid that:

* :func:`rank_counts` compacts rows to distinct ``(group, value)`` pairs and
  ranks them over a range-partitioned layout, so a hot group is split across
  tasks instead of landing in one window partition.
* :func:`ntile_by_limits` finds the few rows at which NTILE's buckets begin,
  from counts per value, and compares every row with them: no sort of all rows.
* :func:`exact_ntile` numbers rows globally through a range-partitioned
  sort plus per-partition offsets, then applies ``NTILE``'s bucket rule.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.session import reliable_checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (NULL forms a group)."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def rank_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """For each distinct ``(group, value)``: rows with a smaller value, a larger
    value, and the group size.

    Returns columns ``group_cols + [value_col, '_less', '_greater', '_n']``.
    Rows are first compacted to distinct ``(group, value)`` pairs, which are
    then range-partitioned on ``(group, value)``: a group larger than one
    task is spread over several partitions, each partition sums its own run
    of the group, and the per-partition totals (a handful of rows per group)
    give the offsets. No task ever holds a whole hot group.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c"))
    order = [F.col(c).asc() for c in group_cols] + [F.col(value_col).asc()]
    placed = reliable_checkpoint(
        counts.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
    )
    run = Window.partitionBy("_pid", *group_cols).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_run = placed.withColumn("_run", F.sum("_c").over(run))
    totals = placed.groupBy("_pid", *group_cols).agg(F.sum("_c").alias("_t"))
    # One row per (partition, group): small even for a hot group.
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group_cols,
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy(*group_cols)).alias("_n"),
    )
    joined = null_safe_join(with_run, offsets, ["_pid", *group_cols])
    le = F.col("_off") + F.col("_run")
    return joined.select(
        *group_cols,
        value_col,
        (le - F.col("_c")).alias("_less"),
        (F.col("_n") - le).alias("_greater"),
        "_n",
    )


def with_rank_counts(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """``df`` with ``_less``, ``_greater`` and ``_n`` of its value within its group."""
    return null_safe_join(df, rank_counts(df, group_cols, value_col), group_cols + [value_col])


def percentile_from_counts(less: Column, n: Column) -> Column:
    """``(rank - 1) / (n - 1)`` with rank = 1 + smaller values; 0 for a lone row."""
    return F.when(n <= 1, F.lit(0.0)).otherwise(less.cast("double") / (n - 1).cast("double"))


def ntile_bucket(i: Column, n: Column, k: int) -> Column:
    """NTILE(k)'s bucket of row ``i`` (1-based) among ``n`` rows.

    With q = n div k and r = n mod k the first r buckets hold q + 1 rows:
    bucket = (i-1) div (q+1) + 1 when i <= r(q+1), else r + (i-1-r(q+1)) div q + 1.
    """
    q = F.floor(n / k)
    r = n % k
    big = r * (q + 1)
    return (
        F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((i - 1 - big) / F.greatest(q, F.lit(1))) + 1)
        .cast("int")
    )


def global_row_number(df: DataFrame, order: list[Column], name: str = "_rn") -> DataFrame:
    """Number all rows 1..n in ``order`` without a single-partition window.

    The rows are range-partitioned and sorted on ``order`` (which must be a
    total order, i.e. end with a unique key), each row takes its position in
    its partition, and the per-partition counts (one row per partition) give
    the offsets. The sorted table is checkpointed once so the positions and
    the counts come from the same materialised data.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sorted_df = reliable_checkpoint(sorted_df)
    mask = (1 << _POS_BITS) - 1
    with_pos = sorted_df.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(mask))
    )
    sizes = with_pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total is tiny whatever the data size.
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    out = with_pos.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_mid", "_pid", "_pos", "_offset")


def group_ntile(df: DataFrame, group_col: str, order: list[Column], k: int, name: str) -> DataFrame:
    """Add ``name`` = NTILE(k) in ``order`` within each group of ``group_col``.

    Meant for few, large groups such as report dates: a group spans many
    tasks, and one row per group is broadcast.
    """
    numbered = global_row_number(df, [F.col(group_col).asc(), *order], "_rn")
    groups = numbered.groupBy(group_col).agg(F.min("_rn").alias("_start"), F.count(F.lit(1)).alias("_n"))
    place = F.col("_rn") - F.col("_start") + 1
    return numbered.join(F.broadcast(groups), group_col).withColumn(name, ntile_bucket(place, F.col("_n"), k)).drop(
        "_rn", "_start", "_n")


def exact_ntile(df: DataFrame, order: list[Column], k: int, name: str) -> DataFrame:
    """Add ``name`` = NTILE(k) over the whole table in ``order``, computed exactly
    and in parallel (see :func:`global_row_number`)."""
    numbered = global_row_number(df, order, "_rn")
    total = numbered.agg(F.count(F.lit(1)).alias("_total"))
    return numbered.withColumn(name, ntile_bucket(F.col("_rn"), total.scalar(), k)).drop("_rn")


def rows_at(df: DataFrame, columns: list[str], positions: list[int]) -> list[tuple]:
    """Values of ``columns`` in the rows at ``positions`` (from 0, below the row count) of the sorted ``df``.

    Rows are counted by the first column, then only those that share a value
    found there by the next, and so on. Where a position is the first of its
    value, the later columns are not needed and left out. The columns have no
    nulls. ``positions`` are few: each adds a condition to the plan.
    """
    found, pending = {}, {p: ((), p) for p in positions}
    for depth, column in enumerate(columns):
        shared = [F.lit(True) if not values else _equal(columns, values) for values, _ in pending.values()]
        rows = df.where(_any(shared)).select(*columns[: depth + 1])
        counts = rank_counts(rows, columns[:depth], column)
        end = F.col("_n") - F.col("_greater")
        here = [_equal(columns, values) & (F.col("_less") <= offset) & (end > offset) for values, offset in pending.values()]
        hits = counts.where(_any(here)).collect()  # at most one row per position
        for position, (values, offset) in list(pending.items()):
            hit = next(h for h in hits if tuple(h[:depth]) == values and h["_less"] <= offset < h["_n"] - h["_greater"])
            pending[position] = ((*values, hit[column]), offset - hit["_less"])
            if offset == hit["_less"] or depth == len(columns) - 1:
                found[position] = pending.pop(position)[0]
        if not pending:
            break
    return [found[p] for p in positions]


def _equal(columns: list[str], values: tuple) -> Column:
    return reduce(and_, (F.col(c) == F.lit(v) for c, v in zip(columns, values)), F.lit(True))


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def ntile_by_limits(df: DataFrame, value: Column, key: str, k: int, name: str) -> DataFrame:
    """Add ``name`` = NTILE(``k``) over the whole table in ascending order of ``value``, ties by the text ``key``.

    Only keys tied at a limit between two buckets are looked at, and of these
    only the ones that begin like the key at the limit are ranked. ``value``
    is never null; a null key comes first. ``df`` is read several times.
    """
    keyed = df.select(value.alias("_value"), F.coalesce(F.col(key), F.lit("")).alias("_key"))
    keyed = keyed.withColumn("_start", F.substring("_key", 1, 3))
    n = df.count()
    starts = [b * (n // k) + min(b, n % k) for b in range(1, k)]
    starts = [s for s in starts if s < n]
    bucket = F.lit(1)
    for limit in rows_at(keyed, ["_value", "_start", "_key"], starts) if starts else []:
        tied = F.coalesce(F.col(key), F.lit("")) >= F.lit(limit[-1] if len(limit) > 1 else "")
        bucket += F.when((value > F.lit(limit[0])) | ((value == F.lit(limit[0])) & tied), 1).otherwise(0)
    return df.withColumn(name, bucket)
