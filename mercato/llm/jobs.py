"""Runnable corpus jobs: each takes ``(spark, base)``, ``base`` being the folder that holds
``documents.parquet`` and ``labels.parquet``, and returns the result DataFrame.

Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (exact_dedup, fingerprints, line_dedup, mixing, near_dedup, packing, personal_data, token_counts, token_files,
                         toxicity, vector_codes)
from mercato.llm.corpus import read_documents
from mercato.session import scratch_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_labels(spark: SparkSession, base: str) -> DataFrame:
    """``id, toxic`` of the labelled documents."""
    return spark.read.parquet(os.path.join(base, "labels.parquet")).select(F.col("doc_id").alias("id"), "toxic")


def cleaned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Texts without repeated passages, and the runs of lines that were removed."""
    found = line_dedup.remove_repeated_passages(read_documents(spark, base))
    return found.select("document.doc_id", "document.text", F.coalesce("removed", F.array().cast(
        "array<struct<line:int,end_line:int>>")).alias("removed_lines"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For each document, which one of its exact copies stays: the newest."""
    return exact_dedup.exact_duplicates(read_documents(spark, base), keep="largest")


def held_out(doc_id) -> F.Column:
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, learnt without the held-out fifth of the labels."""
    labels = read_labels(spark, base).where(~held_out(F.col("id")))
    scores = toxicity.toxicity_scores(read_documents(spark, base), labels)
    return scores.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_dedup.near_duplicates(read_documents(spark, base)).select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    documents, _, _ = mixing.mix(read_documents(spark, base))
    return documents.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def edit_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of each document and of a copy whose last third is replaced, and how alike they are.

    The replacement is the beginning of the next document.
    """
    leaves = fingerprints.merkle_leaves
    rows = fingerprints.with_next_text(read_documents(spark, base)).withColumn("n_chars", F.char_length("text").cast("long"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 3)).cast("int"))
    rows = rows.withColumns({"edited": F.concat(kept, "next_start"), "leaves": leaves(F.col("text"))})
    rows = rows.withColumn("edited_leaves", leaves(F.col("edited")))
    return rows.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.merkle_fingerprint(F.col("leaves")).alias("fingerprint"),
        fingerprints.merkle_fingerprint(F.col("edited_leaves")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        fingerprints.likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"))


def line_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_token_counts(read_documents(spark, base), tokenizer_file("byte_bpe_50k.json"))


def token_archive(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    target = scratch_path(spark, "token-archive")
    files = token_files.write_token_files(
        read_documents(spark, base), target, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_digests(spark, files, target)


def packed_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = packing.cut_documents(read_documents(spark, base), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def coded_vectors(spark: SparkSession, base: str) -> DataFrame:
    """A 16-byte code for every vector, with what it loses, and the digest of the codebooks."""
    vectors = spark.read.parquet(os.path.join(base, "embeddings.parquet"))
    codes, books = vector_codes.vector_codes(vectors)
    return vector_codes.with_label_error(codes).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in each document: how much of each kind in plain formats, and all spans to redact."""
    found = personal_data.personal_data(read_documents(spark, base))
    counts = [F.size(F.filter("plain", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.span_list(F.col("plain")), 256).alias("base_sha256"),
                        personal_data.span_list(F.col("spans")).alias("spans"))
