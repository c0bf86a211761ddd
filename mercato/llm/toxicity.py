"""Toxicity scores from one Kneser-Ney language model per class.

A class's model gives a word its discounted count in that class's texts. What
the discount frees goes to the word's stem, and from there to a shorter stem.
A stem's probability comes from the number of different continuations that
the class forms with it. The last level, and the way each level's share is
split, come from counts that both classes share: in how many surroundings a
word occurs anywhere in the corpus. An expression that neither class knows is
therefore equally likely in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.llm.words import PUNCTUATION, Words, text_bytes, word_runs
from mercato.session import ship_package

STEM_BYTES = (8, 5)  # first bytes of a word that stand for related expressions
DISCOUNT = 0.75
WINDOW_WORDS = 12
STRIKING = 1.0  # log-likelihood ratio from which a word stands out from its text's language and topic

#: Labelled rows that a model is fitted on at most, chosen by a hash of their ids.
MAX_LABELLED = 200_000

HELD_WORDS = 3_000_000  # words that a task sorts at a time, before it sends each different one once

#: Words that make up this share of some texts are counted in parts, as they follow almost any other word.
FREQUENT, SAMPLE_TEXTS, PARTS = 0.001, 50, 32

_CONTEXTS = pa.schema([("word", pa.int64()), ("part", pa.int32()), ("short_stem", pa.int32()), ("counts", pa.int64()), ("previous", pa.list_(pa.int32()))])
_CONTEXTS_TYPE = "word long, part int, short_stem int, counts long, previous array<int>"


HALF = np.uint64(2**32 - 1)


def word_keys(words: Words) -> np.ndarray:
    """A key per word, whose upper half is the 32-bit hash of its stem."""
    return words.stems[0] << np.uint64(32) | words.hashes >> np.uint64(32)


def _contexts(frequent: np.ndarray):
    """A row per different word, with its counts in labelled texts of each class and the different words before it.

    ``frequent`` words have a row for each part of the words before them. 0
    stands before the first word of a text. ``counts`` holds both counts in one
    number, as most of what is shuffled are such rows.
    """

    def sorted_rows(held: list[tuple]) -> pa.RecordBatch:
        word, short_stem, previous, label = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((previous, word))
        word, previous, label = word[order], previous[order], label[order]
        part = np.where(np.isin(word, frequent), 1 + previous // np.uint32(2**32 // PARTS), 0)
        new_word = np.append(True, (np.diff(word) != 0) | (np.diff(part) != 0))
        new_pair = new_word | np.append(True, np.diff(previous) != 0)
        rows = np.flatnonzero(new_word)
        lists = pa.ListArray.from_arrays(pa.array(np.append(np.cumsum(new_pair)[rows] - 1, new_pair.sum()), pa.int32()), pa.array(previous[new_pair].view(np.int32)))
        ordinary, toxic = (np.add.reduceat(label == c, rows, dtype=np.int64) for c in (0, 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(word[rows].view(np.int64)), pa.array(part[rows].astype(np.int32)), pa.array(short_stem[order[rows]].view(np.int32)),
             pa.array(ordinary << 32 | toxic), lists], schema=_CONTEXTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            labels = np.array([-1 if x is None else x for x in batch.column(1).to_pylist()], dtype=np.int8)
            for first, end, words in word_runs(*text_bytes(batch.column(0)), STEM_BYTES, PUNCTUATION):
                if not len(words.hashes):
                    continue
                previous = np.append(np.uint64(0), words.hashes)[:-1].astype(np.uint32)
                previous[words.bounds[:-1][np.diff(words.bounds) > 0]] = 0
                held.append((word_keys(words), words.stems[1].astype(np.uint32), previous, np.repeat(labels[first:end], np.diff(words.bounds))))
                if sum(len(h[0]) for h in held) >= HELD_WORDS:
                    yield sorted_rows(held)
                    held = []
        if held:
            yield sorted_rows(held)

    return run


def frequent_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that are frequent in a few texts. They decide how counting is shared out, not what is counted."""
    some = texts.limit(SAMPLE_TEXTS).select("text", F.lit(1).alias("toxic")).mapInArrow(_contexts(np.zeros(0, np.uint64)), _CONTEXTS_TYPE)
    counts = some.groupBy("word").agg(F.sum("counts").alias("n"))
    rows = counts.where(F.col("n") >= FREQUENT * counts.agg(F.sum("n")).scalar()).collect()  # at most 1 / FREQUENT
    return np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64)


def word_counts(texts: DataFrame) -> DataFrame:
    """A row per different word of ``texts`` (``text`` as binary, ``toxic`` 0, 1 or null).

    Returns keys of the word and its stems (``word, stem, short_stem``), its
    counts in texts of each class (``ordinary, toxic``), and how many different
    words it follows in all texts (``shared``). Each task sends a word once,
    with the 32-bit hashes of all words before it. Words of no labelled text
    count for their stems alone, so only the stem's half of their key is kept.
    """
    sums = [F.max("short_stem").alias("short_stem"), *(F.sum(c).alias(c) for c in ("ordinary", "toxic"))]
    found = texts.select("text", "toxic").mapInArrow(_contexts(frequent_words(texts)), _CONTEXTS_TYPE)
    pairs = found.repartition("word", "part").select("word", "part", "short_stem", "counts", F.posexplode("previous").alias("n", "previous"))
    once = F.when(F.col("n") == 0, F.col("counts")).otherwise(0)
    pairs = pairs.select("word", "part", "short_stem", F.shiftright(once, 32).alias("ordinary"), once.bitwiseAND(int(HALF)).alias("toxic"), "previous")
    counts = pairs.groupBy("word", "part", "previous").agg(*sums).groupBy("word", "part").agg(*sums, F.count("*").alias("shared"))
    known = (F.col("part") > 0) | (F.col("ordinary") + F.col("toxic") > 0)
    counts = stored(counts.withColumn("word", F.when(known, F.col("word")).otherwise(F.col("word").bitwiseAND(-1 << 32))), "word-counts")
    split = counts.where("part > 0").groupBy("word").agg(*sums, F.sum("shared").alias("shared"))
    return counts.where("part = 0").drop("part").unionByName(split).select(
        "word", F.shiftrightunsigned("word", 32).alias("stem"), F.col("short_stem").cast("long").bitwiseAND(int(HALF)).alias("short_stem"),
        "ordinary", "toxic", "shared")


def _level(counts: DataFrame, above: DataFrame | None, parent: str | None) -> DataFrame:
    """Adds each row's chance in the ordinary and the toxic model (``p_ordinary``, ``p_toxic``).

    ``counts`` has ``ordinary`` and ``toxic`` counts and the ``shared`` count of each
    row. The discount frees the same share in both classes, so that words
    unknown to both are evidence for neither.
    """
    sums = counts.agg(F.sum("shared").alias("shared"), *(
        f(c).alias(f"{c}_{n}") for c in ("ordinary", "toxic")
        for n, f in (("sum", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0))))).first()
    counts = counts.where("ordinary + toxic > 0")  # the others' ratios are those of their stems
    free = DISCOUNT * (sums["ordinary_kinds"] + sums["toxic_kinds"]) / (sums["ordinary_sum"] + sums["toxic_sum"])
    if above is None:
        counts = counts.withColumns({f"from_{c}": F.col("shared") / sums["shared"] for c in ("ordinary", "toxic")})
    else:
        above = above.select(F.col(parent), F.col("shared").alias("in_all"),
                             *(F.col(f"p_{c}").alias(f"above_{c}") for c in ("ordinary", "toxic")))
        counts = counts.join(above, parent).withColumns(
            {f"from_{c}": F.col(f"above_{c}") * F.col("shared") / F.col("in_all") for c in ("ordinary", "toxic")})
    return counts.withColumns({f"p_{c}": (
        (1 - free) * F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / (sums[f"{c}_sum"] - DISCOUNT * sums[f"{c}_kinds"])
        + free * F.col(f"from_{c}")) for c in ("ordinary", "toxic")})


def log_ratios(counts: DataFrame) -> list[DataFrame]:
    """Log-likelihood ratios, toxic to ordinary (``hash, ratio``), of words, stems and short stems.

    ``counts`` has a row per word, see :func:`word_counts`. What occurs in no
    labelled text has no row, as its ratio is exactly that of its stem, or 0
    for a short stem.
    """
    kinds = [F.count_if(F.col(c) > 0).alias(c) for c in ("ordinary", "toxic")] + [F.sum("shared").alias("shared")]
    stems = stored(counts.groupBy("stem").agg(F.max("short_stem").alias("short_stem"), *kinds), "stem-counts")
    short = _level(stems.groupBy("short_stem").agg(*kinds), None, None)
    stems = _level(stems, short, "short_stem")
    words = _level(counts.drop("short_stem"), stems, "stem")
    return [x.select(F.col(key).alias("hash"), F.log(F.col("p_toxic") / F.col("p_ordinary")).cast("float").alias("ratio"))
            for x, key in ((words, "word"), (stems, "stem"), (short, "short_stem"))]


def _table(ratios: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in ascending order and their ratios. Labelled texts alone decide how many rows reach the driver."""
    rows = ratios.toArrow()
    hashes = rows["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return np.append(hashes[order], np.uint64(2**64 - 1)), np.append(rows["ratio"].to_numpy()[order], np.float32(np.nan))


def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """The ratio of each hash; NaN where none is known."""
    known, ratios = table
    at = np.searchsorted(known, hashes)
    return np.where(known[at] == hashes, ratios[at], np.float32(np.nan))


_MEASURES = pa.schema([("id", pa.int64()), ("content", pa.int64()), ("whole", pa.float64()), ("passage", pa.float64())])


def _measure(tables):
    """Length-normalised log-likelihood ratio of each text, and of its most toxic passage.

    Both count from the text's usual ratio, as a language or topic that is
    rare in one class's texts shifts all words alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_table, *stem_tables = tables.value
        for batch in batches:
            whole, passage = np.zeros(len(batch)), np.zeros(len(batch))
            for first, end, words in word_runs(*text_bytes(batch.column(2)), STEM_BYTES, PUNCTUATION):
                ratio = _look_up(words_table, word_keys(words))
                for table, stems in zip(stem_tables, words.stems, strict=True):
                    unknown = np.isnan(ratio)
                    ratio[unknown] = _look_up(table, stems[unknown] & HALF)
                ratio = np.nan_to_num(ratio)
                full = np.flatnonzero(np.diff(words.bounds))
                if not len(full):
                    continue
                starts, ends = words.bounds[:-1][full], words.bounds[1:][full]
                usual = np.add.reduceat(np.minimum(ratio, STRIKING), starts, dtype=np.float64) / (ends - starts)
                sums = np.concatenate([[0.0], np.cumsum(ratio - np.repeat(usual, ends - starts))])
                stop = np.minimum(np.arange(len(ratio)) + WINDOW_WORDS, np.repeat(ends, ends - starts))
                whole[first + full] = (sums[ends] - sums[starts]) / (ends - starts)
                passage[first + full] = np.maximum.reduceat(sums[stop] - sums[:-1], starts) / WINDOW_WORDS
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(whole), pa.array(passage)], schema=_MEASURES)

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Probability that each document is toxic, learnt from ``labels`` (``id, toxic`` 0 or 1).

    Three in four labelled documents give the counts of the two class models;
    all documents give the shared counts. The remaining labelled documents
    turn two measures of a text into a probability: the difference of its
    length-normalised log-likelihoods, as a whole and in its most toxic
    passage of a dozen words. ``max_labelled`` bounds the labelled rows used.

    Labels that are null, and rows labelled both ways, teach nothing. Where
    one of the classes has no words in its labelled texts, all scores are the
    share of toxic labels, or 0 without labels. Null and empty texts get the
    score of a text without evidence. Returns ``id, content`` (hash of the
    text) and ``score``, a row per input row; other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    taught = labels.select(F.col("id").cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)").groupBy("id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    taught = taught.where("toxic = most").drop("most").orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    taught = stored(taught.withColumn("role", F.pmod(F.xxhash64(F.lit("role"), "id"), F.lit(4))), "labels")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("content"), F.col(text_col).cast("binary").alias("text"))
    share = texts.select("id", "content", F.lit(taught.agg(F.avg("toxic")).first()[0] or 0.0).alias("score"))
    if taught.where("role > 0").agg(F.count_distinct("toxic")).first()[0] < 2:
        return share

    counted = texts.join(F.broadcast(taught.where("role > 0").select("id", "toxic")), "id", "left").select("text", "toxic")
    counts = word_counts(counted)
    known = counts.agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).first()
    if not known["ordinary"] or not known["toxic"]:
        return share
    tables = spark.sparkContext.broadcast(tuple(_table(x) for x in log_ratios(counts)))
    measures = stored(texts.mapInArrow(_measure(tables), "id long, content long, whole double, passage double"), "measures")
    tables.destroy()

    vector = VectorAssembler(inputCols=["whole", "passage"], outputCol="measures")
    checked = measures.join(F.broadcast(taught.where("role = 0").select("id", "toxic")), "id")
    if checked.agg(F.count_distinct("toxic")).first()[0] < 2:
        return share
    model = LogisticRegression(featuresCol="measures", labelCol="toxic", maxIter=50).fit(vector.transform(checked))
    return model.transform(vector.transform(measures)).select("id", "content", vector_to_array("probability")[1].alias("score"))
