"""Words and word shingles of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a maximal run of characters other than blanks (U+0020, U+0009 to U+000D).  All of
a batch is hashed with a few array operations instead of one Python call per word, which is
what keeps the corpus-wide operators cheap.  Text is taken in steps of about ``STEP`` bytes,
so temporary arrays stay small however long the texts are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

STEP = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[SEPARATOR] = 0
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = {lower: _byte_values(lower) for lower in (True, False)}


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2**64, and their inverses."""

    def series(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, nulls as empty texts, and where each text starts (and ends)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), at


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; see ``located_words``, without the places."""
    return located_words(texts, lower)[:2]


def located_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word; ``lower`` reads A-Z as a-z.

    Returns the hashes in text order and, for each text, the index of its first word (with
    the number of words as a last entry), and where each word starts in the bytes of ``utf8``.
    """
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64)
    data, at = utf8(texts)
    values, hashes, places = _VALUES[lower], [], []
    begin, end = int(at[0]), int(at[-1])
    while begin < end:
        stop = min(begin + STEP, end)
        while stop < end:  # go on to the end of the word
            gaps = np.flatnonzero(SEPARATOR[data[stop : stop + 4096]])
            if len(gaps):
                stop += int(gaps[0])
                break
            stop = min(stop + 4096, end)
        part = data[begin:stop]
        inside = ~SEPARATOR[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = at[np.searchsorted(at, begin) : np.searchsorted(at, stop)] - begin
        first[edges] = inside[edges]  # a new text starts a new word
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = powers(1 << max(20, (stop - begin - 1).bit_length()))
            sums = np.add.reduceat(values[part] * up[: len(part)], starts)
            hashes.append(mix(sums * down[starts]))
            places.append(starts + begin)
        begin = stop
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64), np.zeros(0, np.int64)
    place = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(place, at), place


def shingle_hashes(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``n`` words; a text with fewer words has one shingle, all its words.

    Returns the hashes and the index of each text's first shingle (and the total), repeats kept.
    """
    sizes = np.diff(first)
    counts = np.where(sizes >= n, sizes - n + 1, (sizes > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(at[-1]) - at[owner] + first[owner]
    left = first[owner + 1] - start
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    total = np.minimum(left, n).astype(np.uint64)
    for k in range(n):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64) & _MASK)
        total = total + np.where(left > k, padded[start + k], np.uint64(0)) * factor
    return mix(total), at
