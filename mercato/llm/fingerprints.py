"""Merkle trees of documents: one string tells if texts are equal, and where they differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import WORD
from mercato.operators.ranking import global_row_number

#: Up to eight words with the white space around them, or white space alone.
_LEAF = rf"[\x20\x09-\x0D]*(?:{WORD}[\x20\x09-\x0D]*){{1,8}}|[\x20\x09-\x0D]+"
_NO_ID = -(1 << 63)


def merkle_leaves(text: Column) -> Column:
    """Hashes of a text's leaves, by section (ended by an empty line), paragraph (a line) and leaf.

    A paragraph's leaves are its words in groups of eight, counted from the
    paragraph's start, so an edit leaves other paragraphs' leaves as they are.
    """
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), lambda section: F.transform(
        F.split(section, "\n", -1), lambda paragraph: F.transform(
            F.regexp_extract_all(paragraph, F.lit(_LEAF), F.lit(0)), lambda leaf: F.xxhash64(leaf))))


def merkle_fingerprint(leaves: Column) -> Column:
    """``root/section;section``, a section being ``hash:paragraph,paragraph`` and a paragraph its leaves in hex.

    A section's hash covers its paragraphs, and the root covers the section hashes.
    """
    body = F.transform(leaves, lambda section: F.array_join(F.transform(
        section, lambda paragraph: F.array_join(F.transform(paragraph, lambda x: F.lpad(F.hex(x), 16, "0")), "")), ","))
    sections = F.transform(body, lambda s: F.concat(F.substring(F.sha2(s, 256), 1, 16), F.lit(":"), s))
    root = F.sha2(F.array_join(F.transform(body, lambda s: F.sha2(s, 256)), ""), 256)
    return F.concat(F.substring(root, 1, 32), F.lit("/"), F.array_join(sections, ";"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the larger tree's leaves that the other has too: 1 for equal texts, 0 without a common leaf."""
    a, b = (F.array_distinct(F.flatten(F.flatten(x))) for x in (a, b))
    larger = F.greatest(F.size(a), F.size(b))
    return F.when(larger == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / larger)


def changed_paragraphs(fingerprint: Column, other: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``fingerprint`` that ``other`` lacks; empty if the roots agree."""
    def paragraphs(x: Column) -> Column:
        return F.flatten(F.transform(F.split(F.substring_index(x, "/", -1), ";", -1),
                                     lambda s: F.split(F.substring_index(s, ":", -1), ",", -1)))

    there = paragraphs(other)
    numbered = F.transform(paragraphs(fingerprint), lambda p, i: F.when(~F.array_contains(there, p), i))
    same = F.substring_index(fingerprint, "/", 1) == F.substring_index(other, "/", 1)
    return F.when(same, F.array().cast("array<int>")).otherwise(F.array_compact(numbered))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, next_start, next_leaves``: each text with the beginning and the leaves of the next one.

    Documents follow each other by descending id, null last, and the first
    comes after the last. ``next_start`` has a third as many characters as the
    text, or fewer if the next text is shorter. Null texts are empty. Rows that
    repeat an id and its text are one document.

    The order is found on ids and lengths alone. Whole texts are shuffled
    once, and then only the parts that go to the document before.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    keys = rows.select("id", "content", F.floor(F.char_length("text") / 3).alias("third")).dropDuplicates(["id", "content"])
    order = global_row_number(keys, [F.col("id").desc(), F.col("content").asc()], "place")
    last = order.count()
    before = order.select(F.col("id").alias("to_id"), F.col("content").alias("to_content"), F.col("third").alias("wanted"),
                          (F.col("place") % F.lit(max(last, 1)) + 1).alias("place"))
    links = order.select("id", "content", "place").join(before, "place").drop("place")
    linked = rows.dropDuplicates(["id", "content"]).join(links, ["id", "content"])
    sent = linked.select(F.col("to_id").alias("id"), F.col("to_content").alias("content"),
                         F.substring("text", F.lit(1), F.col("wanted").cast("int")).alias("next_start"),
                         merkle_leaves(F.col("text")).alias("next_leaves"))
    return linked.select("id", "content", "text").join(sent, ["id", "content"]).select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("id"), "text", "next_start", "next_leaves")
