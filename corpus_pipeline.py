"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame; the next one
reads it back from Parquet. ``base`` is the folder of the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import jobs
from mercato.llm.corpus import read_documents, stored
from mercato.llm.line_dedup import remove_repeated_passages
from mercato.llm.mixing import mixed_documents
from mercato.llm.near_dedup import near_duplicates
from mercato.llm.packing import cut_documents, packed_sequences, place_pieces
from mercato.llm.toxicity import toxicity_scores


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose id and text hash are in ``rejected`` (``rejected_id, text_hash``)."""
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"])
                     & (F.xxhash64(docs["text"]) == rejected["text_hash"]), "left_anti")


def recounted(rows: DataFrame) -> DataFrame:
    """The documents in the column ``document``, with ``n_chars`` of their present texts."""
    docs = rows.select("document.*")
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    scores = toxicity_scores(docs, jobs.read_labels(spark, base))
    return without(docs, scores.where("score >= 0.5").select(F.col("id").alias("rejected_id"), F.col("content").alias("text_hash")))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that occur earlier; those with nothing else left go."""
    found = remove_repeated_passages(docs)
    return recounted(found.where(r"removed is null or document.text rlike '[^\\x20\\x09-\\x0D]'"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs)
    return without(docs, groups.where("not kept").select(F.col("doc_id").alias("rejected_id"), "text_hash"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in the target proportions of their sources, in part or repeated where the mix says so."""
    return recounted(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Training sequences of at most 1024 tokens."""
    return packed_sequences(place_pieces(cut_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=0)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages, one after another, on the table ``documents`` of ``base``."""
    docs = read_documents(spark, base)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
