"""Token ids in seekable zstandard files, from which single documents can be read.

A file is a row of independent zstandard frames and ends with a seek table in
the public seekable format: a skippable frame with each frame's compressed
size, size and checksum (the low half of its XXH64). Frames hold the ids of
whole documents as little-endian integers of two or four bytes. The last frame
before the table lists the documents: their ids, token counts, and how many
of them each frame holds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.corpus import stored
from mercato.llm.tokens import encoded_runs
from mercato.session import ship_package

SKIPPABLE_MAGIC, SEEK_TABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
FRAME_TOKENS = 1 << 17
NO_ID = np.iinfo(np.int64).min  # stands for a null document id
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_LISTED = np.dtype([("doc_id", "<i8"), ("tokens", "<i8"), ("frame", "<i4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenWriter:
    """Writes documents, one after another, to an open binary file."""

    def __init__(self, file, id_bytes: int = 2, frame_tokens: int = FRAME_TOKENS) -> None:
        self.file, self.kind, self.frame_tokens = file, f"<u{id_bytes}", frame_tokens
        self.packer = zstandard.ZstdCompressor(level=3)
        self.entries, self.listed, self.waiting, self.held = [], [], [], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.listed.append((NO_ID if doc_id is None else doc_id, len(ids), len(self.entries)))
        self.waiting.append(ids.astype(self.kind).tobytes())
        self.held += len(ids)
        if self.held >= self.frame_tokens:
            self._frame(b"".join(self.waiting))
            self.waiting, self.held = [], 0

    def _frame(self, data: bytes) -> None:
        packed = self.packer.compress(data)
        self.file.write(packed)
        self.entries.append((len(packed), len(data), _checksum(data)))

    def close(self) -> None:
        if self.waiting:
            self._frame(b"".join(self.waiting))
        self._frame(bytes([int(self.kind[-1])]) + np.array(self.listed, dtype=_LISTED).tobytes())
        table = np.array(self.entries, dtype=_ENTRY).tobytes()
        footer = len(self.entries).to_bytes(4, "little") + b"\x80" + SEEK_TABLE_MAGIC.to_bytes(4, "little")
        self.file.write(SKIPPABLE_MAGIC.to_bytes(4, "little") + (len(table) + 9).to_bytes(4, "little") + table + footer)


class TokenReader:
    """Reads a file of :class:`TokenWriter`, and of its frames only those asked for."""

    def __init__(self, file) -> None:
        self.file = file
        end = file.seek(0, 2)
        file.seek(end - 9)
        footer = file.read(9)
        if int.from_bytes(footer[5:], "little") != SEEK_TABLE_MAGIC:
            raise ValueError("the file has no seek table at its end")
        n = int.from_bytes(footer[:4], "little")
        file.seek(end - 9 - n * _ENTRY.itemsize)
        self.entries = np.frombuffer(file.read(n * _ENTRY.itemsize), dtype=_ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        listed = self.frame(n - 1)
        self.kind, self.listed = f"<u{listed[0]}", np.frombuffer(listed, dtype=_LISTED, offset=1)

    def frame(self, k: int) -> bytes:
        self.file.seek(int(self.starts[k]))
        data = zstandard.ZstdDecompressor().decompress(
            self.file.read(int(self.entries["packed"][k])), max_output_size=int(self.entries["size"][k]) or 1)
        if _checksum(data) != self.entries["checksum"][k]:
            raise ValueError(f"frame {k} is damaged: its checksum differs")
        return data

    def documents(self, wanted: Iterable[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
        """``(doc_id, ids)`` of all documents or of those ``wanted``, in file order."""
        frames, tokens = self.listed["frame"], self.listed["tokens"]
        before = np.cumsum(tokens) - tokens
        chosen = np.ones(len(self.listed), bool) if wanted is None else np.isin(self.listed["doc_id"], list(wanted))
        held, data = -1, np.zeros(0, self.kind)
        for k in np.flatnonzero(chosen):
            if frames[k] != held:
                held = frames[k]
                data = np.frombuffer(self.frame(held), dtype=self.kind)
                first = before[np.searchsorted(frames, held)]
            doc_id = int(self.listed["doc_id"][k])
            yield None if doc_id == NO_ID else doc_id, data[before[k] - first:before[k] - first + tokens[k]]


_FILES = pa.schema([("part", pa.int64()), ("path", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())])


def _write(target: str, tokenizer_path: str, end_id: int, id_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = pafs.FileSystem.from_uri(target)
        task, writer = TaskContext.get(), None
        name = f"{folder}/part-{task.partitionId():06d}.ids.zst"
        attempt = f"{folder}/_attempt-{task.taskAttemptId()}"
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, last, encoded in encoded_runs(batch.column(1), tokenizer_path):
                if writer is None:
                    file = store.open_output_stream(attempt, compression=None)
                    writer = TokenWriter(file, id_bytes)
                for k in range(first, last):
                    own = encoded.ids[encoded.bounds[k - first]:encoded.bounds[k - first + 1]]
                    writer.add(ids[k], np.append(own, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            file.close()
            store.move(attempt, name)  # a task that runs again replaces its file by the same one
            yield pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "path": name, "documents": len(writer.listed),
                  "tokens": sum(x[1] for x in writer.listed)}], schema=_FILES)

    return run


def write_token_files(docs: DataFrame, target: str, tokenizer_path: str, end_id: int, id_bytes: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and write them in ascending order of their ids; returns the list of files.

    ``target`` is a new folder in storage that all executors share and
    pyarrow can write (a path, ``file://``, ``hdfs://``, ``s3://``).
    ``end_id`` closes every document; ``id_bytes`` is 2 or 4, as the vocabulary
    needs. Null ids come first; null texts are empty and leave only the end
    id. An empty table writes no file. Other columns are not read.

    Returns ``part, path, documents, tokens``; parts are in document order.
    """
    ship_package(docs.sparkSession)
    store, folder = pafs.FileSystem.from_uri(target)
    store.create_dir(folder)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(_write(target, tokenizer_path, end_id, id_bytes),
                                     "part long, path string, documents long, tokens long"), "token-files")


def _digests(target: str):
    schema = pa.schema([("part", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(target)
        for batch in batches:
            for part, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, start = [], 0
                with store.open_input_file(path) as file:
                    for doc_id, ids in TokenReader(file).documents():
                        rows.append((part, doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def read_token_digests(spark: SparkSession, files: DataFrame, target: str) -> DataFrame:
    """Read every document of ``files`` back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    read = files.select("part", "path").repartition(max(1, files.count()), "part").mapInArrow(  # files spread over all tasks
        _digests(target), "part long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.join(F.broadcast(starts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
