"""Token ids of whole texts, with the work for repeated words done once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from mercato.llm.words import SEGMENT, ByteHashes, text_bytes

KNOWN_PIECES = 1_500_000  # pieces whose ids a worker remembers; then it forgets them all

_BYTES = np.arange(256)
_LETTER = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER
_VISIBLE = _LETTER | _MARK
#: Bytes that can't begin white space, in ASCII or beyond.
_SOLID = (_BYTES > 32) & ~np.isin(_BYTES, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


def cut_points(data: np.ndarray) -> np.ndarray:
    """For each byte of a text, if tokenizers of the byte-level and word kinds always part the text before it.

    That is before a space that a visible character follows, around a single
    line end between visible characters, and between ASCII letters or digits
    and other ASCII characters, but not after an apostrophe ("it's").
    """
    cut = np.zeros(len(data), dtype=bool)
    if len(data) < 3:
        return cut
    letter, mark, visible = _LETTER[data], _MARK[data], _VISIBLE[data]
    cut[:-1] |= (data[:-1] == 32) & _SOLID[data[1:]]
    cut[1:] |= letter[:-1] & mark[1:]
    cut[1:] |= mark[:-1] & (data[:-1] != 39) & letter[1:]
    line = (data[1:-1] == 10) & visible[:-2] & visible[2:]
    cut[1:-1] |= line
    cut[2:] |= line
    return cut


@dataclass
class Encoded:
    """Ids of several texts: text ``k`` has ``ids[bounds[k]:bounds[k + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray | None  # where each token begins, in characters of its text
    ends: np.ndarray | None


class TextEncoder:
    """Encodes texts with a tokenizer file; no special tokens are added.

    Texts are cut where the tokenizer itself always parts them, each different
    piece is encoded once, and its ids are remembered. ``spans`` asks for the
    tokens' positions as well.
    """

    def __init__(self, path: str, spans: bool = False, known_pieces: int = KNOWN_PIECES) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.spans, self.known_pieces = spans, known_pieces
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.hashing = ByteHashes()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # sorted hashes of known pieces
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.values = np.zeros((3 if self.spans else 1, 0), np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        encode = self.tokenizer.encode_batch if self.spans else self.tokenizer.encode_batch_fast
        found = encode(pieces, add_special_tokens=False)
        count = np.array([len(x) for x in found], dtype=np.int64)
        total = int(count.sum())
        values = [np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32, total)]
        if self.spans:
            spans = np.array(list(chain.from_iterable(x.offsets for x in found)), np.uint32).reshape(-1, 2)
            values += [spans[:, 0], spans[:, 1]]
        at = np.searchsorted(self.keys, keys)
        self.first = np.insert(self.first, at, self.values.shape[1] + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.keys = np.insert(self.keys, at, keys)
        self.values = np.concatenate([self.values, np.array(values).reshape(len(self.values), -1)], axis=1)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> Encoded:
        """The ids of texts that lie one after another in ``data``, each beginning at its bound."""
        cut = cut_points(data)
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        raw = data.tobytes()
        for token in self.special:
            at = raw.find(token)
            while at >= 0:  # a text that spells out a special token is encoded in one piece
                k = int(np.searchsorted(bounds, at, side="right")) - 1
                cut[bounds[k] + 1:bounds[k + 1]] = False
                at = raw.find(token, int(bounds[k + 1]))
        starts = np.flatnonzero(cut)
        keys = self.hashing.spans(data, starts, np.append(starts[1:], len(data)))
        different, example, piece = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(different) > self.known_pieces:
            self._forget()
        at = np.searchsorted(self.keys, different)
        new = np.ones(len(different), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != different[inside]
        if new.any():
            ends = np.append(starts[1:], len(data))
            where = example[new]
            self._learn(different[new], [
                raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)])
        at = np.searchsorted(self.keys, different)[piece]
        count = self.count[at]
        before = np.concatenate([[0], np.cumsum(count)])
        source = np.repeat(self.first[at] - before[:-1], count) + np.arange(before[-1])
        token_bounds = before[np.searchsorted(starts, bounds)]
        if not self.spans:
            return Encoded(self.values[0, source], token_bounds, None, None)
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        begins = characters[starts] - characters[bounds[np.searchsorted(bounds, starts, side="right") - 1]]
        shift = np.repeat(begins, count)
        return Encoded(self.values[0, source], token_bounds, self.values[1, source] + shift, self.values[2, source] + shift)


@lru_cache(maxsize=1)
def _encoder(path: str, spans: bool) -> TextEncoder:
    return TextEncoder(path, spans)


def encoded_runs(texts: pa.Array, path: str, spans: bool = False) -> Iterator[tuple[int, int, Encoded]]:
    """``(first text, end text, encoded)`` for runs of whole texts, about a megabyte or one longer text each.

    Null texts are empty. A worker's tasks share one encoder.
    """
    data, offsets = text_bytes(texts)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SEGMENT, side="right")) - 1)
        yield i, j, _encoder(path, spans).encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j
