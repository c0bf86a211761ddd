"""Packing documents into sequences of equal length by their length histogram."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.llm.tokens import encoded_runs
from mercato.session import ship_package

SEQUENCE_TOKENS = 1024

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                     ("ids", pa.binary()), ("part", pa.int64()), ("nth", pa.int64())])
_PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, ids binary, part long, nth long"


def _pieces(tokenizer_path: str, end_id: int, size: int):
    """Encode texts and cut them at multiples of ``size``; pieces of one length are counted in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, last, encoded in encoded_runs(batch.column(1), tokenizer_path):
                rows, tokens, bounds = [], encoded.ids.tobytes(), encoded.bounds.tolist()
                for doc_id, low, high in zip(ids[first:last], bounds[:-1], bounds[1:], strict=True):
                    text = tokens[4 * low:4 * high] + end
                    for at in range(0, high - low + 1, size):
                        piece = text[4 * at:4 * (at + size)]
                        n = len(piece) // 4
                        rows.append((doc_id, at, n, high - low + 1, piece, part, seen[n]))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return run


def pack_histogram(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; every length is used as often as it occurs.

    Lengths are placed longest first. Each goes to the pattern that is
    shortest so far, or opens a new one if it fits in none. All sequences of
    a pattern are filled at once, so the work depends on the number of
    different lengths and not on that of documents.
    """
    done: list[tuple[tuple[int, ...], int]] = []
    open_patterns: list[tuple[int, tuple[int, ...], int]] = []  # length so far, lengths, sequences
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not open_patterns or open_patterns[0][0] + length > size:
                fits = size // length  # equal lengths also share a sequence
                each = min(fits, left)
                placed = ((length,) * each, left // each)
                left %= each
            else:
                used, lengths, sequences = heapq.heappop(open_patterns)
                each = min((size - used) // length, max(1, left // sequences)) if left >= sequences else 1
                filled = min(sequences, left // each)
                if filled < sequences:
                    heapq.heappush(open_patterns, (used, lengths, sequences - filled))
                placed = (lengths + (length,) * each, filled)
                left -= each * filled
            total = sum(placed[0])
            if total == size:
                done.append(placed)
            else:
                heapq.heappush(open_patterns, (total, *placed))
    return done + [(lengths, sequences) for _, lengths, sequences in open_patterns]


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, close each with ``end_id`` and cut it into pieces of at most ``size`` tokens.

    Null texts count as empty and leave only the end id. Returns a stored table
    ``doc_id, start, length, doc_tokens, ids`` (little-endian unsigned 32-bit)
    and the pieces' places among those of equal length, ``part, nth``.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return stored(rows.mapInArrow(_pieces(tokenizer_path, end_id, size), _PIECES_DDL), "pieces")


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Put every piece into a sequence of at most ``size`` tokens: adds ``sequence_id, offset``.

    Only the length histogram (``size`` rows at most) reaches the driver, which
    turns it into packing patterns. Pieces of one length are ranked through
    their counts per task and find their sequence by rank, so a length that
    most documents share is no one task's work. An empty table gives an empty
    result. All columns but ``part, nth`` come back.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    taken, rows, sequence = Counter(), [], 0
    for lengths, sequences in pack_histogram(histogram, size):
        offset = 0
        for length, each in Counter(lengths).items():
            end = taken[length] + each * sequences
            rows.append((length, taken[length], end, each, sequence, offset))
            taken[length], offset = end, offset + each * length
        sequence += sequences
    slots = pieces.sparkSession.createDataFrame(
        rows, "slot_length long, low long, high long, each long, first_sequence long, first_offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(ranks, ["part", "length"]).withColumn("rank", F.col("earlier") + F.col("nth"))
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    at = F.col("rank") - F.col("low")
    kept = [c for c in pieces.columns if c not in ("part", "nth")]
    return ranked.join(F.broadcast(slots), fits).select(
        *kept, (F.col("first_sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + at % F.col("each") * F.col("length")).alias("offset"))


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences of :func:`place_pieces`: ``sequence_id, length, documents, ids``.

    ``documents`` lists ``offset, doc_id, start, length`` of each piece;
    ``ids`` are little-endian unsigned 32-bit integers without padding.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    joined = F.aggregate("pieces", F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return placed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", (F.length(joined) / 4).cast("int").alias("length"),
        F.transform("pieces", lambda p: F.struct(p["offset"], p["doc_id"], p["start"], p["length"])).alias("documents"),
        joined.alias("ids"))
