"""Exact duplicates: Patricia tries over whole texts decide which copy stays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.session import ship_package


@dataclass
class Owner:
    """What a terminal node holds: how many texts ended here, and which one stays."""

    leaf: int
    rows: int = 0
    best: tuple = ()

    def add(self, rank: tuple, rows: int) -> None:
        self.rows += rows
        if not self.best or rank < self.best:
            self.best = rank


@dataclass
class Node:
    label: bytes = b""
    children: dict[int, Node] = field(default_factory=dict)
    owner: Owner | None = None


class PatriciaTrie:
    """A compressed radix trie over byte strings; every edge holds as many bytes as it can."""

    def __init__(self) -> None:
        self.root = Node()

    def owner(self, text: bytes, new_leaf: int) -> Owner:
        """The terminal node of ``text``, made with the number ``new_leaf`` if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                at = len(text)
            elif text.startswith(child.label, at):
                at += len(child.label)
            else:
                shared = _shared_length(child.label, text, at)
                middle = Node(child.label[:shared], {child.label[shared]: child})
                child.label = child.label[shared:]
                node.children[text[at]] = child = middle
                at += shared
            node = child
        if node.owner is None:
            node.owner = Owner(new_leaf)
        return node.owner


def _shared_length(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        mid = (low + high + 1) // 2
        if label[:mid] == text[at:at + mid]:
            low = mid
        else:
            high = mid - 1
    return low


_LOCAL = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("leaf", pa.int64()), ("rows", pa.int64()),
                    ("text_sha256", pa.string()), ("size", pa.int64()), ("hash", pa.int64()), ("text", pa.binary())])
_LOCAL_DDL = "row long, id long, leaf long, rows long, text_sha256 string, size long, hash long, text binary"


def _rank(doc_id: int | None, row: int, largest: bool) -> tuple:
    """Smaller is better: the wanted end of the ids first, null ids last, ties by row."""
    return (doc_id is None, (-doc_id if largest else doc_id) if doc_id is not None else 0, row)


def _local_owners(largest: bool, held_bytes: int):
    """Merge the copies that one task sees; each distinct text leaves it once per ``held_bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        trie, rows, texts, held = PatriciaTrie(), [], {}, 0

        def flush() -> pa.RecordBatch:
            out = []
            for number, doc_id, owner in rows:
                stays = owner.best[2] == number
                text = texts[owner.leaf] if stays else None
                digest = hashlib.sha256(text).digest() if stays else b""
                out.append((number, doc_id, owner.leaf, owner.rows if stays else None, digest.hex() if stays else None,
                            len(text) if stays else None,
                            int.from_bytes(digest[:8], "big", signed=True) if stays else None, text))
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out), _LOCAL, strict=True)], schema=_LOCAL)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = (text.as_py() or b"").lower()  # of bytes: A-Z only
                owner = trie.owner(text, row)
                if owner.leaf == row:
                    texts[row] = text
                    held += len(text)
                owner.add(_rank(doc_id, row, largest), 1)
                rows.append((row, doc_id, owner))
                row += 1
                if held >= held_bytes or len(rows) >= 100_000:
                    yield flush()
                    trie, rows, texts, held = PatriciaTrie(), [], {}, 0
        if rows:
            yield flush()

    return run


_GLOBAL = pa.schema([("leaf", pa.int64()), ("keep_row", pa.int64()), ("keep_id", pa.int64()),
                     ("group_size", pa.int64()), ("text_sha256", pa.string())])
_GLOBAL_DDL = "leaf long, keep_row long, keep_id long, group_size long, text_sha256 string"


def _global_owners(largest: bool):
    """Insert the texts that tasks have sent on, sorted by length and hash.

    Texts of one length and hash form a subtree of their own. It is emitted
    and freed as soon as the next begins; what waits its turn lies in Spark's
    sorted spill files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtree, trie, members, done = None, PatriciaTrie(), [], []

        def finish() -> None:
            done.extend((leaf, o.best[2], o.best[3], o.rows, sha) for leaf, sha, o in members)

        def emitted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*done), _GLOBAL, strict=True)], schema=_GLOBAL)

        for batch in batches:
            ids = [batch.column(k).to_pylist() for k in range(7)]
            for row, doc_id, leaf, rows, sha, size, h, text in zip(*ids, batch.column(7), strict=True):
                if (size, h) != subtree:
                    finish()
                    subtree, trie, members = (size, h), PatriciaTrie(), []
                owner = trie.owner(text.as_py(), leaf)
                owner.add((*_rank(doc_id, row, largest), doc_id), rows)
                members.append((leaf, sha, owner))
            if done:
                yield emitted()
                done = []
        finish()
        if done:
            yield emitted()

    return run


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     held_bytes: int = 32 << 20) -> DataFrame:
    """Which row stays of each group of equal texts; one output row per input row.

    Texts are equal when their bytes are, after lower-casing A-Z; null counts
    as empty, so null and empty texts form one group. ``keep`` is the end of
    the ids that wins, ``smallest`` or ``largest``. Of rows that repeat an id
    and its text, one stays; null ids lose to all others, and ``keep_id`` is
    null where a group has no id at all. An empty table gives an empty result.
    Other columns of ``docs`` are not read.

    Every task first merges the copies it sees itself, in tries of at most
    ``held_bytes`` of text, so that a text repeated a billion times is
    shuffled once per trie and not once per row. The remaining texts are dealt
    out by length and content hash and merged in tries again. Texts are
    compared as whole byte strings; no hash decides that two are equal.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` (of the
    lower-cased text).
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is {keep!r}, not 'smallest' or 'largest'")
    largest = keep == "largest"
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    local = stored(rows.mapInArrow(_local_owners(largest, held_bytes), _LOCAL_DDL), "copies")
    owners = (
        local.where("text is not null").repartition("size", "hash").sortWithinPartitions("size", "hash")
        .mapInArrow(_global_owners(largest), _GLOBAL_DDL)
    )
    return local.select("row", "id", "leaf").join(owners, "leaf").select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256")
