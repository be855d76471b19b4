"""Vectorised word splitting: hashes of all words of many texts at once.

The word rules here name only ASCII characters, and every byte of a longer
UTF-8 character lies above them, so texts are split on their bytes.  A word's
hash is a sum of random 64-bit values of its bytes, each times an odd random
value of its position, then mixed.  Different words meet with a chance of about
2**-60 per pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit values; one to one."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
# Words as runs of digits, letters a-z and all characters outside ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
# Words as runs of anything but the space and the controls 0x09 to 0x0D.
NOT_BLANK = ~_byte_set((0x20, 0x20), (0x09, 0x0D))

_BYTE_VALUES = mix64(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))
_positions = np.zeros(0, dtype=U64)


def position_values(n: int) -> np.ndarray:
    global _positions
    if len(_positions) < n:
        size = max(256, 2 * n)
        _positions = mix64(np.arange(1_000, 1_000 + size, dtype=U64) * U64(0xD1342543DE82EF95)) | U64(1)
    return _positions


@dataclass
class Words:
    """Word hashes of several texts, one after another; text i owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array, and where each text starts and ends in them."""
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    n = len(texts)
    bounds = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    if data is None or not n:
        return np.zeros(0, dtype=np.uint8), np.zeros(n + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; no word crosses the bounds of a text."""
    inside = word_bytes[data]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[cuts] = False
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of non-empty, ordered, disjoint byte spans."""
    if not len(starts):
        return np.zeros(0, dtype=U64)
    sizes = ends - starts
    firsts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    shift = np.repeat(starts - firsts, sizes)
    order = np.arange(len(shift))
    values = _BYTE_VALUES[data[order + shift]]
    values *= position_values(int(sizes.max()))[order - np.repeat(firsts, sizes)]
    return mix64(np.add.reduceat(values, firsts) + sizes.astype(U64))


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Words of texts, A-Z lower-cased first."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_spans(data, bounds, word_bytes)
    return Words(span_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def chain(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words; run i begins at word i."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=U64)
    run = mix64(hashes[:n] + U64(width))
    for k in range(1, width):
        run = mix64(run * U64(0x9E3779B97F4A7C15) + hashes[k : k + n])
    return run
