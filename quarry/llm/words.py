"""Words and word n-grams of whole Arrow batches as 64-bit hashes, with NumPy.

A word is a run of characters other than space and ``\\t`` to ``\\r``; ``A-Z`` count as
``a-z``. Everything works on the batch's UTF-8 bytes at once, so a very long text costs
no more per byte than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)[_LOWER]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's UTF-8 bytes and where each text starts (one more entry: the end). Null: empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the batch, and where each text's words start (one more entry: the end)."""
    data, offsets = text_bytes(texts)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] |= inside[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # sum of byte value times a power of the place in the word; bytes between words add nothing
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = np.cumprod(np.full(int(place.max()) + 1, _MULTIPLIER, np.uint64))
    values = _BYTE[data] * powers[place]
    values[~inside] = 0
    return mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, offsets)


def hashed_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for the n words from each place on; the last n - 1 places have none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total = mixed(total) + words[k : len(words) - n + 1 + k]
    return mixed(total)


def distinct_shingles(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-word shingles as ascending hashes, and where each text's begin.

    A text of fewer words has one shingle, of all its words; one without words has none.
    """
    words, bounds = hashed_words(texts)
    counts = np.diff(bounds)
    every = hashed_ngrams(words, n)
    sets, sizes = [], np.zeros(len(counts), np.int64)
    for i, (at, count) in enumerate(zip(bounds[:-1].tolist(), counts.tolist(), strict=True)):
        if count >= n:
            own = np.unique(every[at : at + count - n + 1])
        elif count:
            own = hashed_ngrams(words[at : at + count], count) + np.uint64(count)
        else:
            continue
        sets.append(own)
        sizes[i] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.r_[0, np.cumsum(sizes)]


def slices(texts: pa.Array, most: int = 250_000) -> Iterator[pa.Array]:
    """The batch in runs of about ``most`` bytes, which bounds the memory that NumPy takes for it.

    Memory that earlier batches freed goes back to the system, so idle Python workers stay small.
    """
    pa.default_memory_pool().release_unused()
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield texts.slice(at, end - at)
        at = end
