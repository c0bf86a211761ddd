"""Mixing the sources of a corpus to target weights, block by block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.corpus import WORD, stored, word_count

BLOCK_WORDS = 256
LEAST_BLOCKS = 64  # small sources get shorter blocks, so that their share can be met
SHARD_BLOCKS = 4096
MOST_REPEATS = 3
_NO_ID = -(1 << 63)


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """``index`` (0 to ``size`` - 1) under a pseudorandom permutation chosen by ``seed``.

    Every round pairs the indexes by mirroring them about a random point, and
    a random bit of each pair decides whether it swaps.
    """
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.xxhash64(*seed, r) - x, size)
        return F.when(F.xxhash64(*seed, r, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), index.cast("long"), swap)


def repeating_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight``: the weights in turn, by sources in code-point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))  # a row per source
    return sources.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words to take of each source: ``source, weight, source_size, target``.

    Sources (``source, source_size``) share their total size by weight. None
    gets more than ``most_repeats`` times its size; what that frees goes to the
    others by weight. Sources are taken in the order in which a growing share
    fills them: one is full if all up to it fit into the total.
    """
    sources = sizes.join(weights.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(most_repeats).cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    sources = sources.withColumns({
        "total": F.sum("source_size").over(everything),
        "share": F.col("limit") / F.col("weight") * F.sum("weight").over(after),
        "filled": F.coalesce(F.sum("limit").over(before), F.lit(0.0))})
    full = F.col("filled") + F.col("share") <= F.col("total")
    sources = sources.withColumns({
        "full": full, "left": F.col("total") - F.sum(F.when(full, F.col("limit")).otherwise(0.0)).over(everything),
        "open": F.sum(F.when(full, 0).otherwise(F.col("weight"))).over(everything)})
    return sources.select("source", "weight", "source_size", F.when(
        F.col("full"), F.col("limit")).otherwise(F.col("left") * F.col("weight") / F.col("open")).alias("target"))


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", block_words: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Draw as many words from the sources as there are, in the proportions of ``weights``.

    The words of a source lie one document after another and are cut into
    blocks of equal length. Output shards have a fixed number of slots. Which
    source fills a slot is drawn at random; the counts of a shard are
    multinomial under the condition that all shards together meet the
    targets. A source's slots pass through a pseudorandom permutation of its
    blocks, a new one each time all are used, so no block is taken twice more
    than another and reruns agree.

    ``weights`` has ``source, weight``; by default 1, 2, 3 in turn. Null is a
    source like others. Rows that repeat an id and its text are one document.
    Texts without words are never taken. Other columns are not read.

    Returns three tables: documents (``id, content`` (hash of the text), ``size,
    source_size, target, taken``), their taken parts (``id, content, first_word,
    words, uses``) and the slots (``shard, slot, source_number, block``).
    """
    spark = docs.sparkSession
    rows = stored(docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text_col).alias("content"),
        F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")
    ).dropDuplicates(["id", "content"]), "sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sizes, weights if weights is not None else repeating_weights(sizes))
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.ceil(F.col("source_size") / LEAST_BLOCKS))).cast("long")
    numbered = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("block_words", block).withColumns({
        "blocks": F.ceil(F.col("source_size") / F.col("block_words")),
        "source_number": F.row_number().over(numbered)})
    slots = F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0)
    sources = stored(sources.withColumn("slots", slots.cast("long")).withColumn(
        "first_slot", F.sum("slots").over(numbered) - F.col("slots")), "sources")

    total = sources.agg(F.sum("slots")).first()[0] or 0
    stretch = max(1, total // 1000)  # joins a drawn number to its source by equality
    reach = F.sequence(F.floor(F.col("first_slot") / stretch), F.floor((F.col("first_slot") + F.col("slots") - 1) / stretch))
    ranges = sources.where("slots > 0").select("source_number", "first_slot", "slots", "blocks", F.explode(reach).alias("stretch"))
    drawn = spark.range(total).select(
        F.col("id").alias("slot"), permuted(F.col("id"), F.lit(total), F.lit(seed)).alias("drawn"))
    chosen = drawn.withColumn("stretch", F.floor(F.col("drawn") / stretch)).join(ranges, "stretch").where(
        "drawn >= first_slot and drawn < first_slot + slots").withColumn("nth", F.col("drawn") - F.col("first_slot"))
    chosen = chosen.select(
        F.floor(F.col("slot") / SHARD_BLOCKS).alias("shard"), "slot", "source_number",
        permuted(F.col("nth") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_number"),
                 F.floor(F.col("nth") / F.col("blocks"))).alias("block"))
    uses = chosen.groupBy("source_number", "block").agg(F.count("*").alias("uses"))

    # Where each document begins among its source's words: a sum over groups, and one inside each.
    groups = max(1, rows.count() // 10_000)
    rows = rows.withColumn("group", F.pmod(F.xxhash64(F.lit(seed), "id", "content"), F.lit(groups)))
    earlier = Window.partitionBy("source").orderBy("group")
    starts = rows.groupBy("source", "group").agg(F.sum("size").alias("group_size")).select(
        F.col("source").alias("of_source"), F.col("group").alias("of_group"),
        (F.sum("group_size").over(earlier) - F.col("group_size")).alias("group_start"))
    inside = Window.partitionBy("source", "group").orderBy("id", "content")
    placed = rows.withColumn("start", F.sum("size").over(inside) - F.col("size")).join(
        starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("group") == F.col("of_group"))
    ).withColumn("start", F.col("start") + F.col("group_start"))
    known = sources.select(F.col("source").alias("named"), "source_number", "source_size", "target", "block_words")
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("named"))).select(
        "id", "content", "size", "source_number", "source_size", "target", "block_words", "start")
    covered = F.sequence(F.floor(F.col("start") / F.col("block_words")),
                         F.floor((F.col("start") + F.col("size") - 1) / F.col("block_words")))
    parts = placed.where("size > 0").withColumn("block", F.explode(covered)).join(uses, ["source_number", "block"])
    first = F.greatest(F.col("block") * F.col("block_words"), F.col("start")) - F.col("start")
    end = F.least((F.col("block") + 1) * F.col("block_words") - F.col("start"), F.col("size"))
    parts = parts.select("id", "content", first.alias("first_word"), (end - first).alias("words"), "uses")
    taken = parts.groupBy("id", "content").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    documents = placed.join(taken, ["id", "content"], "left").select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("id"), "content", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"))
    return documents, parts, chosen


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """``document``: the input rows with the words that :func:`mix` takes, and again for what it takes again.

    The first copy of a document has all words taken once or more, the second
    those taken twice or more, and so on. White space stays with the word
    before it.
    """
    _, parts, _ = mix(docs, weights, id_col, text_col, source_col, block_words, seed)
    spans = F.array_sort(F.collect_list(F.struct("first_word", "words", "uses")))
    plans = parts.groupBy("id", "content").agg(spans.alias("spans"), F.max("uses").alias("most"))
    keyed = docs.select(F.struct("*").alias("document"), F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.xxhash64(text_col).alias("content")).dropDuplicates(["id", "content"])
    copies = keyed.join(plans, ["id", "content"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "most")))
    text = F.col("document")[text_col]
    chosen = F.filter("spans", lambda s: s["uses"] >= F.col("copy"))
    count = F.aggregate(chosen, F.lit(0).cast("long"), lambda n, s: n + s["words"])
    words = F.regexp_extract_all(text, F.lit(rf"{WORD}[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform(
        chosen, lambda s: F.slice(F.col("pieces"), (s["first_word"] + 1).cast("int"), s["words"].cast("int")))), "")
    copies = copies.withColumn("whole", count == word_count(text))
    copies = copies.withColumn("pieces", F.when(~F.col("whole"), words))
    return copies.select(F.col("document").withField(
        f"`{text_col}`", F.when(F.col("whole"), text).otherwise(cut)).alias("document"))
