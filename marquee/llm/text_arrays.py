"""Texts as numpy arrays: byte buffers, word hashes, rolling hashes.

The operators that work inside Arrow batches share these helpers. A text column arrives as one
byte buffer with offsets, and all words or windows of many texts are hashed in a few array
operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# White space that separates words: space and the control characters 0x09 to 0x0D.
SPACE_BYTES = np.zeros(256, dtype=bool)
SPACE_BYTES[[0x20, *range(0x09, 0x0E)]] = True

# Lower-cases A-Z and leaves every other byte as it is.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, dtype=np.uint64)
_BLOCK = 1 << 15
# Odd numbers have an inverse modulo 2**64, which moves a window's sum back to its start.
_INVERSE_POWERS = np.full(_BLOCK, pow(int(_BASE), -1, 1 << 64), dtype=np.uint64)
_INVERSE_POWERS[0] = 1
np.multiply.accumulate(_INVERSE_POWERS, out=_INVERSE_POWERS)


def pieces(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``max_bytes`` each, a single longer text alone."""
    _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the ``len(texts) + 1`` offsets; NULL is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any subset of bits can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if len(_POWERS) < n:
        _POWERS = np.full(max(n, 4096), _BASE, dtype=np.uint64)
        _POWERS[0] = 1
        np.multiply.accumulate(_POWERS, out=_POWERS)
    return _POWERS


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's stretch of ``values``."""
    total = np.append(0, np.cumsum(values))
    return total[offsets[1:]] - total[offsets[:-1]]


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = SPACE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and ``len(texts) + 1`` offsets into them.

    Words are runs of bytes that ``separators`` doesn't mark; a text boundary also ends a word.
    """
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    # Separators count zero, so that summing up to the next start adds nothing for them.
    gaps = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, gaps)
    values = (data[at[0]:].astype(np.uint64) + np.uint64(1)) * _powers(int(gaps.max()))[place]
    values[~inside[at[0]:]] = 0
    return mix(np.add.reduceat(values, at - at[0])), np.searchsorted(at, offsets)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = SPACE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in order, and ``len(texts) + 1`` offsets into them.

    Words are runs of bytes that ``separators`` doesn't mark; a text boundary also ends a word.
    """
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside & edge[:-1]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & edge[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets)


def cut_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data`` from ``starts`` to ``ends``, in order and apart, as binary strings."""
    steps = np.zeros(len(data) + 1, dtype=np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    taken = data[np.cumsum(steps[:-1], dtype=np.int8).astype(bool)]
    offsets = np.append(0, np.cumsum(ends - starts))
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(taken)])


def rolling_hashes(data: np.ndarray, width: int, spread: bool = True) -> np.ndarray:
    """Hashes of all windows of ``width`` values, one for each start; empty if there is none.

    A window's hash is a difference of running sums, so its cost does not depend on ``width``. Blocks
    that fit the processor's cache bound the powers needed. Without ``spread`` only the high bits are
    even; ``mix`` then gives the usual hashes.
    """
    out = np.empty(max(len(data) - width + 1, 0), dtype=np.uint64)
    powers, inverse = _powers(_BLOCK + width), _INVERSE_POWERS
    for a in range(0, len(out), _BLOCK):
        values = data[a:a + _BLOCK + width - 1].astype(np.uint64)
        values += np.uint64(1)
        values *= powers[:len(values)]
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values, out=sums[1:])
        hashes = sums[width:] - sums[:-width]
        hashes *= inverse[:len(hashes)]
        out[a:a + _BLOCK] = mix(hashes) if spread else hashes
    return out
