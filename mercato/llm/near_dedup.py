"""Near duplicates: MinHash bands find candidates, full shingle sets confirm them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.corpus import stored
from mercato.llm.words import mixed, shingles, text_bytes, word_runs
from mercato.session import ship_package

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75

#: Two sets at the least similarity of 0.75 share all 6 minima of a band with probability
#: 0.178, so 48 bands miss such a pair once in 12,000 times, and a more similar one less often.
BANDS, ROWS = 48, 6

#: Bounds of what one task compares: texts and shingles in a block.
BLOCK_TEXTS, BLOCK_SHINGLES = 2_000, 1_000_000


def universal_hashes(n: int, seed: int = 48271) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of ``n`` multiply-add hash functions on 32-bit values."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors[:, None], rng.integers(0, 1 << 32, n, dtype=np.uint32)[:, None]


def minima(items: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a non-empty set."""
    low = (items >> np.uint64(32)).astype(np.uint32)
    out = None
    for k in range(0, len(low), 4096):
        part = (low[k:k + 4096] * factors + offsets).min(axis=1)
        out = part if out is None else np.minimum(out, part)
    return out


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal minima in the same band."""
    rows = signature.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows.shape[1]):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


_SKETCH = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()), ("content", pa.binary()),
                     ("bands", pa.list_(pa.int64()))])
_SKETCH_DDL = "id long, text_hash long, n_shingles long, content binary, bands array<long>"


def _sketches(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, offsets = universal_hashes(bands * rows)
        for batch in batches:
            sizes, contents, keys = [], [], []
            for first, end, words in word_runs(*text_bytes(batch.column(2))):
                for k in range(end - first):
                    items = shingles(words.hashes[words.bounds[k]:words.bounds[k + 1]], SHINGLE_WORDS)
                    sizes.append(len(items))
                    if len(items):
                        contents.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                        keys.append(band_keys(minima(items, factors, offsets), bands))
                    else:
                        contents.append(None)
                        keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], schema=_SKETCH)

    return run


class Forest:
    """Union-find over 0..n-1."""

    def __init__(self, n: int) -> None:
        self.above = list(range(n))

    def root(self, i: int) -> int:
        while self.above[i] != i:
            self.above[i] = self.above[self.above[i]]
            i = self.above[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.above[max(i, j)] = min(i, j)
        return i != j


def links(sets: list[np.ndarray], groups: np.ndarray, percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Pairs that connect all sets that similar sets connect, at most one per set.

    Sets are similar when ``100 * |intersection| >= percent * |union|``. Only
    sets of one group are promised to be compared. The overlaps of a set with
    all others are counted at once from the sets that hold each of its items.
    Sets already connected with their group's most common one need no count:
    a link from outside is found from the other end.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, item, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_item = owner[np.argsort(item, kind="stable")]
    first = np.concatenate([[0], np.cumsum(holders)])
    ends = np.cumsum(sizes)
    spread = np.add.reduceat(holders[item], ends - sizes)
    order = np.lexsort((-spread, groups))
    pivots: dict[int, int] = {}
    forest, out = Forest(n), []
    for i in order.tolist():
        pivot = pivots.setdefault(int(groups[i]), i)
        if pivot != i and forest.root(i) == forest.root(pivot):
            continue
        mine = item[ends[i] - sizes[i]:ends[i]]
        mine = mine[holders[mine] > 1]
        many = holders[mine]
        if not len(mine):
            continue
        skip = np.repeat(first[mine] - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
        common = np.bincount(by_item[skip + np.arange(len(skip))], minlength=n)
        common[i] = 0
        similar = np.flatnonzero((common > 0) & (100 * common >= percent * (sizes[i] + sizes - common)))
        out.extend((i, j) for j in similar.tolist() if forest.join(i, j))
    return out


def _confirmed(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        # Grouped by component, so that equal numbers stand for one group.
        texts = pa.array(block["text"], pa.large_binary())
        sets = []
        for first, end, words in word_runs(*text_bytes(texts)):
            sets += [shingles(words.hashes[words.bounds[k]:words.bounds[k + 1]], SHINGLE_WORDS)
                     for k in range(end - first)]
        ids = block["id"].to_numpy()
        pairs = links(sets, block["candidate_group"].to_numpy(), percent)
        return pd.DataFrame({"a": [ids[i] for i, _ in pairs], "b": [ids[j] for _, j in pairs]}, dtype="int64")

    return run


def _blocks(members: DataFrame) -> DataFrame:
    """Deal out candidate groups (``id, candidate_group, n_shingles``) into blocks that a task can hold.

    Small groups share blocks. A group beyond the bounds is cut into parts,
    and every two parts meet in one block, so no pair is left out.
    """
    groups = members.groupBy("candidate_group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"))
    total = members.agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts")
    ).first()["parts"] or 1
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    dealt = members.join(groups, "candidate_group").withColumn("part", part)
    shared = dealt.where("parts = 1").select(
        "id", "candidate_group", F.lit(None).cast("long").alias("owner"),
        F.pmod(F.xxhash64("candidate_group"), F.lit(total)).alias("low"), F.lit(0).cast("long").alias("high"))
    cut = dealt.where("parts > 1").withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)"))).select(
        "id", "candidate_group", F.col("candidate_group").alias("owner"),
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return shared.unionByName(cut)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = SIMILAR_PERCENT, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents whose sets of 5-word shingles are at least ``percent`` % alike.

    Words end at white space and A-Z count as a-z; a text of fewer than five
    words is one shingle. Null and empty texts have no shingles and are alike
    to nothing. Groups are connected through any chain of similar documents;
    ``component_id`` is the smallest id of the group.

    1. Each text gives a signature of minima under ``bands * rows`` universal
       hash functions, and a key per band. Texts with equal shingle sets go on
       as one, however many there are.
    2. Texts that share a band key are candidates: they are tied to the
       smallest id of that key, and the connected components of these ties
       are candidate groups.
    3. Inside candidate groups, full shingle sets confirm or reject links.
       Connected components of the confirmed links are the result.

    Rows that repeat an id and text share their result. A row with a null id
    can't be named; it is returned with a null component and ``kept`` true.
    An empty table gives an empty result. Other columns are not read.

    Returns ``doc_id, text_hash, n_shingles, component_id, kept``, one row per input row.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).cast("binary").alias("text"))
    sketches = stored(texts.mapInArrow(_sketches(bands, rows), _SKETCH_DDL), "sketches")
    named = sketches.where("id is not null and n_shingles > 0")
    distinct = named.groupBy("content").agg(F.min(F.struct("id", "n_shingles", "bands")).alias("first"))
    distinct = distinct.select("content", "first.*")
    keys = distinct.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("texts")).where("texts > 1")
    candidates = connected_components(
        keys.join(shared, "band").select(F.col("id").alias("a"), F.col("least").alias("b")))
    members = distinct.join(candidates.withColumnRenamed("node", "id"), "id").select(
        "id", "n_shingles", F.col("component").alias("candidate_group"))
    blocks = _blocks(stored(members, "candidates"))
    confirmed = (
        texts.where("text is not null").join(blocks.hint("merge"), "id")  # one plan, however few candidates there are
        .groupBy("owner", "low", "high").applyInPandas(_confirmed(percent), "a long, b long")
    )
    groups = connected_components(confirmed).withColumnRenamed("node", "id")
    components = distinct.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    # Equal sets share a component; each row finds its own by content.
    named = F.when(F.col("id").isNotNull(), F.col("content")).alias("content")
    return sketches.select("id", "text_hash", "n_shingles", named).join(components, "content", "left").select(
        F.col("id").alias("doc_id"), "text_hash", "n_shingles", F.coalesce("component", "id").alias("component_id"),
        (F.col("component").isNull() | (F.col("component") == F.col("id"))).alias("kept"))
