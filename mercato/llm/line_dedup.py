"""Repeated passages: runs of lines that occurred before are found by winnowing and removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.llm.words import mixed, powers_of, text_bytes, word_runs
from mercato.session import ship_package

#: Shortest passage that counts as repeated, in words.
PASSAGE_WORDS = 50

_WINDOWS = pa.schema([("id", pa.int64()), ("content", pa.int64()), ("line", pa.int32()), ("end_line", pa.int32()),
                      ("window", pa.int64()), ("fingerprint", pa.int64()), ("chosen", pa.int32())])
_WINDOWS_DDL = "id long, content long, line int, end_line int, window long, fingerprint long, chosen int"


def line_windows(data: np.ndarray, texts: np.ndarray, words, passage_words: int) -> tuple[np.ndarray, ...]:
    """The windows of some texts: from each line on, and up to each line, the fewest lines that hold ``passage_words`` words.

    ``texts`` has the byte position at which each text begins, and the end.
    Lines without words don't count. Returns per window: number of its text,
    line number of its first line and after its last one, hash of its lines,
    the least line hash in it (its fingerprint), and 1 if it is the first
    window to choose that line, else 0.
    """
    n = len(words.hashes)
    if not n:
        return (np.zeros(0, np.int64),) * 6
    text = np.repeat(np.arange(len(texts) - 1), np.diff(words.bounds))
    newlines = np.flatnonzero(data == 10)
    number = np.searchsorted(newlines, words.starts)
    fresh = np.ones(n, dtype=bool)
    fresh[1:] = (number[1:] != number[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(fresh)
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    lines = mixed(np.add.reduceat(words.hashes * (mixed(place.astype(np.uint64) + np.uint64(1)) | np.uint64(1)), first))
    text, number = text[first], number[first] - np.searchsorted(newlines, texts[text[first]])

    begins = np.append(first, n)  # words before each line
    ends = np.searchsorted(begins, begins[:-1] + passage_words)
    last_of_text = np.searchsorted(text, text, side="right")
    start = np.flatnonzero((ends <= last_of_text) & (ends <= len(lines)))
    back = np.searchsorted(begins, begins[1:] - passage_words, side="right") - 1
    up_to = np.flatnonzero(back >= np.searchsorted(text, text))
    up_to = up_to[ends[back[up_to]] != up_to + 1]  # the others are there already
    start, end = np.append(start, back[up_to]), np.append(ends[start], up_to + 1)
    if not len(start):
        return (np.zeros(0, np.int64),) * 6
    base = np.uint64(0x9E3779B97F4A7C15)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(lines * powers_of(base, len(lines)))])
    undo = powers_of(np.uint64(pow(int(base), -1, 1 << 64)), len(lines))
    window = mixed((sums[end] - sums[start]) * undo[start])
    # The least line of each window, the last one of equals: its place is kept in the low bits.
    places = np.uint64((1 << 20) - 1)
    ranked = lines & ~places | places - (np.arange(len(lines), dtype=np.uint64) & places)
    ranked = np.minimum.reduceat(np.append(ranked, np.uint64(2**64 - 1)), np.ravel(np.column_stack([start, end])))[::2]
    place = start + ((places - (ranked & places)).astype(np.int64) - start & int(places))
    chosen = np.zeros(len(place), dtype=np.int64)
    chosen[np.unique(place, return_index=True)[1]] = 1
    return text[start], number[start], number[end - 1] + 1, window, lines[place], chosen


def _windows(passage_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, contents = batch.column(0), batch.column(1)
            data, offsets = text_bytes(batch.column(2))
            for first, end, words in word_runs(data, offsets):
                lo, hi = offsets[first], offsets[end]
                words.starts = words.starts - lo
                text, line, end_line, window, least, chosen = line_windows(
                    data[lo:hi], offsets[first:end + 1] - lo, words, passage_words)
                at = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(at), contents.take(at), pa.array(line.astype(np.int32)), pa.array(end_line.astype(np.int32)),
                     pa.array(window.astype(np.uint64).view(np.int64)), pa.array(least.astype(np.uint64).view(np.int64)),
                     pa.array(chosen.astype(np.int32))], schema=_WINDOWS)

    return run


def whole_runs(windows: Column) -> Column:
    """Sorted ``line, end_line`` pairs, those that overlap or touch joined to one."""

    def add(runs: Column, window: Column) -> Column:
        last = F.element_at(runs, -1)
        joined = F.struct(last["line"].alias("line"), F.greatest(last["end_line"], window["end_line"]).alias("end_line"))
        return F.when(window["line"] <= last["end_line"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(joined))).otherwise(
            F.concat(runs, F.array(window)))

    return F.aggregate(F.slice(windows, 2, F.size(windows)), F.slice(windows, 1, 1), add)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Runs of lines that occur earlier, in a document of smaller id or higher up in the same one.

    1. From every line on, and up to every line, a window takes the fewest
       lines that hold ``passage_words`` words. The windows inside a passage
       of that many words cover all its lines. A window's least line hash is
       its fingerprint, which is the same wherever the window occurs.
    2. Fingerprints chosen in two places or more join their windows, and the
       earliest place of each window is its original.
    3. Windows that have an original elsewhere and overlap or touch are joined
       to whole runs.

    Lines are compared by their words: white space and the case of A-Z don't
    count. Null ids come last. Rows that repeat an id and its text are one
    document. Returns ``id, content`` (hash of the text), ``runs`` (array of
    ``line, end_line``; lines count from 0), for documents that have any.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long"), F.xxhash64(text_col), F.col(text_col).cast("binary"))
    windows = stored(rows.mapInArrow(_windows(passage_words), _WINDOWS_DDL), "windows")
    shared = windows.groupBy("fingerprint").agg(F.sum("chosen").alias("places")).where("places > 1")
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "content", "line", "end_line")
    candidates = windows.join(shared, "fingerprint", "left_semi").select("window", place.alias("here"))
    originals = candidates.groupBy("window").agg(F.min("here").alias("original"), F.count("*").alias("n")).where("n > 1")
    same_text = F.col("here.id").eqNullSafe(F.col("original.id")) & (F.col("here.content") == F.col("original.content"))
    later = candidates.join(originals, "window").where(~same_text | (F.col("here.line") >= F.col("original.end_line")))
    return later.groupBy("here.id", "here.content").agg(
        whole_runs(F.array_sort(F.collect_set(F.struct("here.line", "here.end_line")))).alias("runs"))


def without_lines(text: Column, runs: Column) -> Column:
    """``text`` without the lines in ``runs``."""
    inside = lambda i: F.exists(runs, lambda r: (i >= r["line"]) & (i < r["end_line"]))
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~inside(i)), "\n")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``document`` (the input row, its text without repeated passages) and ``removed`` (runs of lines, or null).

    See :func:`repeated_passages` for what counts as repeated. The first
    occurrence of each passage stays. Texts without repeats, null texts and
    empty ones stay as they are; a text may become empty. Every row and column
    comes back.
    """
    found = repeated_passages(docs, id_col, text_col, passage_words)
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).cast("long").alias("own_id"),
                       F.xxhash64(text_col).alias("own_content"))
    joined = rows.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_content") == F.col("content")), "left")
    text = F.col("document")[text_col]
    kept = F.when(F.col("runs").isNull(), text).otherwise(without_lines(text, F.col("runs")))
    return joined.select(F.col("document").withField(f"`{text_col}`", kept).alias("document"), F.col("runs").alias("removed"))
