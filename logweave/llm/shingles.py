"""Word shingles of whole texts as 64-bit hashes, many texts at a time.

Words are runs of bytes other than space and the control characters 9 to 13,
with A-Z lower-cased.  A text's set holds the hash of every run of five words;
a text of one to four words has one element, its whole sequence; a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20250117)
_BYTE_CODES = _random.integers(0, 2**64, (64, 256), dtype=np.uint64)
_BYTE_CODES[:, 65:91] = _BYTE_CODES[:, 97:123]
_PLACE = _random.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, *range(9, 14)]] = False


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts data[offsets[i]:offsets[i + 1]], and the words before each text."""
    inside = _IN_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    before = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    at = np.flatnonzero(inside)
    begins = np.searchsorted(at, starts)
    place = at - np.repeat(starts, np.diff(begins, append=len(at)))
    codes = _BYTE_CODES[place & 63, data[at]]
    if place.max() > 63:
        codes *= (2 * (place >> 6) + 1).astype(np.uint64)
    return mixed(np.add.reduceat(codes, begins)), before


def shingle_sets(words: np.ndarray, before: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    runs = np.zeros(0, np.uint64)
    if len(words) >= SHINGLE_WORDS:
        n = len(words) - SHINGLE_WORDS + 1
        runs = words[:n] * _PLACE[0]
        for k in range(1, SHINGLE_WORDS):
            runs += words[k : n + k] * _PLACE[k]
        runs = mixed(runs)
    for lo, hi in zip(before[:-1], before[1:]):
        if hi - lo >= SHINGLE_WORDS:
            yield np.unique(runs[lo : hi - SHINGLE_WORDS + 1])
        elif hi > lo:
            yield mixed((words[lo:hi] * _PLACE[: hi - lo]).sum(keepdims=True) + np.uint64(hi - lo))
        else:
            yield np.zeros(0, np.uint64)


def sets_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of every value of a binary column, null as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null(b"")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES, side="right")) - 1)
        hi = min(hi, len(texts))
        yield from shingle_sets(*word_hashes(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]))
        lo = hi
