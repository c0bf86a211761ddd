"""Short codes for vectors: each part of a vector is named after the nearest entry of a codebook.

Codebooks come from a few rounds of k-means over all vectors. Nearest entries
are found with pivots: a part's distances to a few fixed points are computed
once and stored. In each round the entries' distances to the same points tell
how near an entry can be at least. Entries are tried in that order, and what
can't be nearer than the best so far is never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.llm.vectors import matrix, whole_vectors

PIVOTS = 3
CHUNK = 4096  # vectors compared at a time; bounds the table of lower limits

_PLACED = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("units", pa.binary()), ("to_pivots", pa.binary())])
_SUMS = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("members", pa.int64()), ("sums", pa.list_(pa.int64()))])
_CODES = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("codes", pa.binary()), ("error", pa.int64())])


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """``count`` of the ``entries`` that lie far apart: each next one is farthest from those before."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        apart = ((entries[:, None].astype(np.int64) - entries[chosen]) ** 2).sum(2).min(1)
        chosen.append(int(apart.argmax()))
    return entries[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each point to each pivot."""
    return np.sqrt(((points[:, None].astype(np.float64) - pivots) ** 2).sum(2)).astype(np.float32)


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, from_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and exact squared distance of each point's nearest entry; the lower index wins ties.

    ``to_pivots`` and ``from_pivots`` are the distances of points and entries to the same pivots.
    """
    lower = np.zeros((len(points), len(entries)), dtype=np.float32)
    for k in range(to_pivots.shape[1]):
        np.maximum(lower, np.abs(to_pivots[:, k, None] - from_pivots[:, k]), out=lower)
    lower -= 1e-6 * (to_pivots.max(initial=0) + from_pivots.max(initial=0))  # what rounding may have added
    code = np.full(len(points), len(entries))
    best = np.full(len(points), np.iinfo(np.int64).max)
    open_points = np.arange(len(points))
    while len(open_points):
        entry = lower.argmin(1)
        limit = np.maximum(lower[np.arange(len(lower)), entry], 0).astype(np.float64)
        going = limit * limit <= best[open_points]  # an exhausted row has an infinite limit
        open_points, entry, lower = open_points[going], entry[going], lower[going]
        found = ((points[open_points].astype(np.int64) - entries[entry]) ** 2).sum(1)
        better = (found < best[open_points]) | ((found == best[open_points]) & (entry < code[open_points]))
        best[open_points[better]], code[open_points[better]] = found[better], entry[better]
        lower[np.arange(len(lower)), entry] = np.inf
    return code, best


class Codebooks:
    """The entries of all parts (``parts x entries x components``) with their fixed pivots."""

    def __init__(self, entries: np.ndarray, pivots: list[np.ndarray]):
        self.entries, self.pivots = entries, pivots
        self.width = entries.shape[0] * entries.shape[2]
        self.from_pivots = [distances(e, p) for e, p in zip(entries, pivots, strict=True)]

    def assigned(self, batch: pa.RecordBatch) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """``(rows, vectors by part, codes, squared distances)`` for some rows at a time."""
        parts = len(self.entries)
        vectors = matrix(batch.column("units"), self.width).reshape(len(batch), parts, -1)
        to_pivots = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), np.float32).reshape(len(batch), parts, -1)
        for first in range(0, len(batch), CHUNK):
            rows = slice(first, min(first + CHUNK, len(batch)))
            found = [nearest(vectors[rows, p], to_pivots[rows, p], self.entries[p], self.from_pivots[p]) for p in range(parts)]
            yield rows, vectors[rows], np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _place(books: Codebooks):
    """Adds each part's distances to its pivots."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(2), books.width).reshape(len(batch), len(books.pivots), -1)
            near = np.stack([distances(vectors[:, p], pivots) for p, pivots in enumerate(books.pivots)], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x.tobytes() for x in near], pa.binary())], schema=_PLACED)

    return run


def _member_sums(books: Codebooks):
    """Number and componentwise sum of the parts that each entry is nearest to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, length = books.entries.shape
        members, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, length), np.int64)
        for batch in batches:
            for _, vectors, codes, _ in books.assigned(batch):
                for p in range(parts):
                    members[p] += np.bincount(codes[:, p], minlength=size)
                    for c in range(length):
                        sums[p, :, c] += np.bincount(codes[:, p], vectors[:, p, c], size).astype(np.int64)
        part, entry = np.nonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(members[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], schema=_SUMS)

    return run


def _encode(books: Codebooks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, codes, error in books.assigned(batch):
                some = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                     pa.array(error.sum(1))], schema=_CODES)

    return run


def vector_codes(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``id, label, codes, error`` of each vector, and the codebooks behind them.

    Vectors are cut into ``parts`` equal parts. A part's codebook (at most 256
    ``entries``) starts as that part of the vectors with the smallest ids;
    each round moves every entry to the floored mean of the parts nearest to
    it, and leaves entries that none is nearest to. ``codes`` has a byte per
    part, ``error`` is the squared distance between a vector and what its
    codes stand for, in 1/256 of the vectors' unit.

    Null vectors and vectors with null, NaN or infinite components get no row.
    Shorter vectors, and lengths that can't be cut equally, are filled up with
    zeros. A repeated row counts each time; of rows with equal ids, the lower
    label and components come first. With fewer vectors than ``entries`` the
    codebooks are smaller; without any components, they and the result are empty.
    """
    spark = df.sparkSession
    vectors, width = whole_vectors(df, id_col, vector_col, label_col)
    length = -(-width // parts)
    if not length:
        return spark.createDataFrame([], "id long, label long, codes binary, error long"), np.zeros((parts, 0, 0), np.int64)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "label", "units").limit(entries).toArrow()
    start = matrix(first["units"], parts * length).reshape(-1, parts, length).transpose(1, 0, 2).astype(np.int64)
    pivots = [choose_pivots(e) for e in start]
    placed = stored(vectors.mapInArrow(_place(Codebooks(start, pivots)), "id long, label long, units binary, to_pivots binary"), "placed-vectors")
    books = start
    for _ in range(rounds):
        found = placed.mapInArrow(_member_sums(Codebooks(books, pivots)), "part int, entry int, members long, sums array<long>")
        means = found.groupBy("part", "entry").agg(F.sum("members").alias("members"), F.array(
            *(F.sum(F.col("sums")[c]) for c in range(length))).alias("sums"))
        books = books.copy()
        for r in means.collect():  # a row per codebook entry
            books[r["part"], r["entry"]] = [s // r["members"] for s in r["sums"]]
    return placed.mapInArrow(_encode(Codebooks(books, pivots)), "id long, label long, codes binary, error long"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Adds ``label_error``: the error of all vectors of a row's label; null labels count as one."""
    codes = stored(codes, "vector-codes")
    sums = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as comma-separated decimals, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
