"""Words and word hashes of whole Arrow batches of texts, in numpy.

A word is a maximal run of bytes other than ASCII white space (space and
\\x09 to \\x0D); A-Z count as a-z. Word hashes are 64-bit polynomial hashes
taken from running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20  # bytes hashed at a time; bounds the memory of the running sums
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters other than letters and digits, for words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_VALUE = np.random.default_rng(20160).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return powers_of(_BASE, SEGMENT + 1), powers_of(_BASE_INVERSE, SEGMENT + 1)


def powers_of(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power 0..n-1, modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class ByteHashes:
    """Hashes of byte spans, from running sums over a megabyte at a time."""

    values = np.random.default_rng(977).integers(1, 1 << 63, 256, dtype=np.uint64)

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[start:end]``, for spans in ascending order."""
        if len(data) <= SEGMENT:
            power, inverse = _powers()
        else:
            power, inverse = powers_of(_BASE, len(data) + 1), powers_of(_BASE_INVERSE, len(data) + 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.values[data] * power[:len(data)])])
        return mixed((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """The words of some consecutive texts, or of a part of one long text."""

    hashes: np.ndarray  # uint64, one per word
    stems: np.ndarray  # uint64 hashes of its first bytes, a row per asked length
    starts: np.ndarray  # byte position of each word in the batch's data
    bounds: np.ndarray  # word index at which each text begins, and the end


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def _hash_segment(data: np.ndarray, text_starts: np.ndarray, stems: tuple[int, ...],
                  gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, stem hashes and starts of the words in ``data``; no word crosses a text start."""
    solid = ~gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[text_starts] = True
    edge[0] = edge[-1] = True
    first = solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers()
    if len(data) >= len(power):  # a single word longer than a segment
        power, inverse = powers_of(_BASE, len(data) + 1), powers_of(_BASE_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[:len(data)], out=sums[1:])
    before, undo = sums[starts], inverse[starts]
    whole = mixed((sums[ends] - before) * undo)
    heads = [mixed((sums[np.minimum(ends, starts + n)] - before) * undo) for n in stems]
    return whole, np.array(heads, dtype=np.uint64).reshape(len(stems), len(starts)), starts


def word_runs(data: np.ndarray, offsets: np.ndarray, stems: tuple[int, ...] = (),
              gaps: np.ndarray = SPACE) -> Iterator[tuple[int, int, Words]]:
    """``(first text, end text, words)`` for runs of whole texts, in order.

    ``stems`` are lengths of first bytes to hash as well; ``gaps`` tells for
    each byte value if it lies between words.

    A run holds about :data:`SEGMENT` bytes, or one longer text, whose words
    are hashed segment by segment.
    """
    n, i = len(offsets) - 1, 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SEGMENT, side="right")) - 1)
        lo, hi = int(offsets[i]), int(offsets[j])
        parts = []
        while lo < hi:
            cut = hi
            if hi - lo > SEGMENT:
                space = np.flatnonzero(gaps[data[lo:lo + SEGMENT]])
                if len(space):
                    cut = lo + int(space[-1]) + 1
                else:
                    space = np.flatnonzero(gaps[data[lo + SEGMENT:hi]])
                    cut = lo + SEGMENT + int(space[0]) + 1 if len(space) else hi
            inside = offsets[i:j]
            inside = inside[(inside >= lo) & (inside < cut)] - lo
            whole, heads, starts = _hash_segment(data[lo:cut], inside, stems, gaps)
            parts.append((whole, heads, starts + lo))
            lo = cut
        whole, heads, starts = (np.concatenate(x, axis=-1) for x in zip(*parts)) if parts else (
            np.zeros(0, np.uint64), np.zeros((len(stems), 0), np.uint64), np.zeros(0, np.int64))
        yield i, j, Words(whole, heads, starts, np.searchsorted(starts, offsets[i:j + 1]))
        i = j


def shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """The sorted set of ``size``-word shingles of one text; a shorter text is one shingle."""
    if not len(hashes):
        return hashes
    factors = powers_of(np.uint64(0xC2B2AE3D27D4EB4F), size)
    width = min(size, len(hashes))
    out = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for k in range(width):
        out += hashes[k:k + len(out)] * factors[k]
    return np.unique(mixed(out + np.uint64(width)))
