"""Vectors with whole-number components, so that sums and products of them are exact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.session import ship_package

SCALE = 256
#: Largest size of a whole-number component. Sums of 4096 products of two such numbers are exact as doubles.
LARGEST = 1 << 20

_UNITS = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("units", pa.binary())])


def _to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column(2).filter(batch.column(2).is_valid())
        rows = batch.filter(batch.column(2).is_valid())
        x = pc.list_flatten(vectors).cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
        ends = np.cumsum(pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64))
        finite = np.isfinite(x)
        bad = np.concatenate([[0], np.cumsum(~finite)])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        units = np.clip(np.floor(np.where(finite, x, 0) * SCALE), -LARGEST, LARGEST).astype("<i4")
        good = np.flatnonzero(bad[ends] == bad[starts]) if len(ends) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(good)), rows.column(1).take(pa.array(good)),
             pa.array([units[starts[k]:ends[k]].tobytes() for k in good], pa.binary())], schema=_UNITS)


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """``id, label, units`` of all rows with a usable vector, and the length of the longest.

    ``units`` holds floor(256 x) of each component as little-endian 32-bit
    integers; components beyond 4096 count as 4096. Null vectors and those
    with a null, NaN or infinite component are left out.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"))
    units = stored(rows.mapInArrow(_to_units, "id long, label long, units binary"), "vectors")
    return units, (units.agg(F.max(F.octet_length("units"))).first()[0] or 0) // 4


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows of a matrix, shorter ones filled up with zeros."""
    values = column.to_pylist()
    if all(len(v) == 4 * width for v in values):
        return np.frombuffer(b"".join(values), "<i4").reshape(len(values), width)
    return np.frombuffer(b"".join(v.ljust(4 * width, b"\0") for v in values), "<i4").reshape(len(values), width)
