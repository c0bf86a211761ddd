"""Hard negatives: vectors of another label that are nearly as close to an anchor as one of its own label.

All anchors meet all vectors, in groups: a task keeps one group of vectors,
stored by dimension, and the anchors pass by. For each anchor the dimensions
are read in order of its largest components. What the unread dimensions can
still add, at least and at most, rules out most vectors long before the end;
only the rest get an exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.llm.vectors import matrix, whole_vectors

GROUP_BYTES = 64 << 20  # size of a group of vectors in a task's memory
STEP = 8  # dimensions read between two looks at what is still possible

_FOUND = pa.schema([("anchor_id", pa.int64()), ("choice", pa.int32()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                    ("id", pa.int64()), ("score", pa.int64())])
_FOUND_TYPE = "anchor_id long, choice int, positive_id long, positive_score long, id long, score long"


def still_possible(least: np.ndarray, most: np.ndarray, limits: np.ndarray, first: int) -> np.ndarray:
    """Which rows, with scores between ``least`` and ``most``, can be among the ``first`` of a range of scores.

    ``limits`` holds the lowest and highest score of each range.
    """
    possible = np.zeros(len(least), dtype=bool)
    for low, high in limits:
        inside = (most >= low) & (least <= high)
        sure = least[(least >= low) & (most <= high)]
        if len(sure) > first:
            inside &= most >= np.partition(sure, len(sure) - first)[len(sure) - first]
        possible |= inside
    return possible


class VectorGroup:
    """Some vectors by dimension, in order of their labels."""

    def __init__(self, batches: list[pa.RecordBatch], width: int):
        rows = pa.Table.from_batches(batches)
        labels = rows["label"].to_numpy()
        order = np.argsort(labels, kind="stable")
        self.ids, self.labels = rows["id"].fill_null(-1).to_numpy()[order], labels[order]
        self.known = rows["id"].is_valid().to_numpy()[order]
        self.columns = np.ascontiguousarray(matrix(rows["units"], width)[order].T, dtype=np.float64)
        self.smallest, self.largest = self.columns.min(1), self.columns.max(1)

    def scores(self, anchor: np.ndarray, rows: slice, allowed: np.ndarray, limits: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and exact scores of all ``allowed`` rows that can be among the ``first`` of a range."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.smallest, anchor * self.largest], axis=0)[:, order]
        rest = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1))], axis=1)
        columns = self.columns[:, rows]
        at, score = np.flatnonzero(allowed), np.zeros(len(allowed))
        for begin in range(0, len(order), STEP):
            for d in order[begin:begin + STEP]:
                score += anchor[d] * (columns[d] if begin == 0 else columns[d, at])
            if begin == 0:
                score = score[at]
            least, most = score[:, None].T + rest[:, min(begin + STEP, len(order)), None]
            possible = still_possible(least, most, limits, first)
            at, score = at[possible], score[possible]
        return at + rows.start, score.astype(np.int64)

    def best(self, anchor_id: int, label: int, anchor: np.ndarray, limits: np.ndarray, first: int,
             same_label: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(range, ids, scores)`` of the best rows in each range of scores; the smaller id wins ties."""
        begin, end = np.searchsorted(self.labels, [label, label + 1])
        rows = slice(begin, end) if same_label else slice(0, len(self.labels))
        allowed = self.known[rows] & (self.ids[rows] != anchor_id)
        if not same_label:
            allowed[begin:end] = False
        at, score = self.scores(anchor, rows, allowed, limits, first)
        for k, (low, high) in enumerate(limits):
            inside = np.flatnonzero((score >= low) & (score <= high))
            inside = inside[np.lexsort((self.ids[at[inside]], -score[inside]))[:first]]
            yield k, self.ids[at[inside]], score[inside]


def _search(width: int, first: int, percent: tuple[int, int] | None):
    """Best rows of each anchor in a task's group: of its own label, or near each of its positives."""

    def found(group: VectorGroup, anchors: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        positives = zip(anchors["positive_ids"].to_pylist(), anchors["positive_scores"].to_pylist(), strict=True)
        for anchor_id, label, vector, (ids, scores) in zip(
                anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["units"], width).astype(np.float64), positives, strict=True):
            if percent is None:
                ids, scores, limits = [None], [None], np.array([[-np.inf, np.inf]])
            else:
                limits = np.array([(-(-percent[0] * s // 100), percent[1] * s // 100) for s in scores])
            for k, near, score in group.best(anchor_id, label, vector, limits, first, percent is None):
                out += [(anchor_id, k, ids[k], scores[k], i, s) for i, s in zip(near.tolist(), score.tolist(), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 6, _FOUND, strict=True)], schema=_FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, group = None, [], None
        for batch in batches:
            parts, anchor = batch["part"].to_numpy(), batch["anchor"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(parts) != 0) | np.diff(anchor)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(batch)]):
                if begin == end:
                    continue
                if parts[begin] != part:
                    part, rows, group = parts[begin], [], None
                some = batch.slice(begin, end - begin)
                if not anchor[begin]:
                    rows.append(some)
                elif rows:
                    group = group or VectorGroup(rows, width)
                    yield found(group, some)

    return run


def _meet(vectors: DataFrame, anchors: DataFrame, groups: int, search) -> DataFrame:
    """Every anchor's finds in every group of vectors."""
    none = F.lit(None).cast("array<long>")
    rows = vectors.select(F.pmod(F.monotonically_increasing_id(), F.lit(groups)).cast("int").alias("part"), F.lit(False).alias("anchor"),
                          "id", "label", "units", none.alias("positive_ids"), none.alias("positive_scores"))
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), F.lit(True).alias("anchor"),
                             "id", "label", "units", "positive_ids", "positive_scores")
    return rows.unionByName(passing).repartitionById(groups, F.col("part")).sortWithinPartitions("part", "anchor").mapInArrow(search, _FOUND_TYPE)


def _first(found: DataFrame, n: int) -> DataFrame:
    """The best ``n`` finds of each anchor and positive, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "choice").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(df: DataFrame, is_anchor, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = 5, negatives: int = 5, percent: tuple[int, int] = (80, 100)) -> DataFrame:
    """The hardest negatives of each anchor and each of its positives.

    A score is the inner product of two vectors of whole numbers, floor(256 x)
    of each component. Higher scores come first, then smaller ids. An anchor's
    positives are its first ``positives`` other rows of the same label.
    Negatives have another label and a score within ``percent`` of the
    positive's score; the first ``negatives`` are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on the column ``id``. Rows without id, label
    or usable vector (see :func:`~mercato.llm.vectors.whole_vectors`) take no
    part. Shorter vectors are filled up with zeros. A row that occurs twice can
    be found twice; an id is an anchor once, with its smallest label and
    vector, and never finds itself. Anchors without positives, and positives
    without negatives, have no rows.
    """
    vectors, width = whole_vectors(df, id_col, vector_col, label_col)
    vectors = vectors.where("id is not null and label is not null")
    groups = max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-vectors.count() * width * 8 // GROUP_BYTES))
    anchors = vectors.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "units")).alias("a")).select("id", "a.*")

    none = F.lit(None).cast("array<long>")
    alone = anchors.select("*", none.alias("positive_ids"), none.alias("positive_scores"))
    same = stored(_first(_meet(vectors, alone, groups, _search(width, positives, None)), positives), "positives")
    ranked = same.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("p"))
    paired = anchors.join(ranked, "id").select("id", "label", "units", F.col("p.positive").alias("positive_ids"), F.col("p.score").alias("positive_scores"))
    other = _first(_meet(vectors, paired, groups, _search(width, negatives, percent)), negatives)
    return other.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
