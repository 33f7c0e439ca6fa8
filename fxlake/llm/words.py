"""Words and word shingles of whole texts, hashed in numpy over Arrow buffers.

A word is a maximal run of characters other than space, tab, newline, vertical
tab, form feed and carriage return; A-Z count as a-z.  Hashing works on the UTF-8
bytes of many texts at once, in blocks of ``BLOCK_BYTES``, so memory stays bounded
however long a text or a batch is (one text longer than a block is one block).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything but letters, digits and non-ASCII characters.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values (the SplitMix finaliser)."""
    z = values + np.uint64((int(seed) * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``length``, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if length <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:length]


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Splits a string array into blocks ``(first row, bytes, offsets)``; row ``i``
    of a block is ``bytes[offsets[i]:offsets[i + 1]]``.  A null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of a block starts and ends, and each row's first word index
    (one more entry than rows).  ``separators`` marks the bytes between words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def span_hashes(data: np.ndarray, first: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """Hashes of the bytes from ``first`` up to each array of ends."""
    if not len(data):
        return [np.zeros(0, np.uint64) for _ in ends]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, len(data)), out=sums[1:])
    shift = _power_table(_BASE_INVERSE, len(data))[first]
    return [mix((sums[end] - sums[first]) * shift) for end in ends]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, in order, and each row's first word index."""
    first, last, bounds = word_spans(data, offsets, separators)
    return span_hashes(data, first, last)[0], bounds


def shingle_sets(texts: pa.Array | pa.ChunkedArray, k: int) -> Iterator[np.ndarray]:
    """Each text's set of distinct ``k``-word shingles as sorted 64-bit hashes.

    A text of one to ``k - 1`` words has one shingle, its whole word sequence; a
    null, empty or blank text has the empty set.
    """
    for _, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets)
        padded = np.concatenate([words, np.zeros(k, np.uint64)])
        grams = np.zeros(len(words), np.uint64)
        for i in range(k):
            grams = mix(grams + padded[i : i + len(words)], i + 1)
        for low, high in zip(bounds[:-1], bounds[1:]):
            if high - low >= k:
                yield np.unique(grams[low : high - k + 1])
            elif high > low:
                short = np.zeros(1, np.uint64)
                for i in range(low, high):
                    short = mix(short + words[i], k + 1 + i - low)
                yield short
            else:
                yield np.zeros(0, np.uint64)
