"""Word hashes of whole batches of texts with numpy, without a loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20260101)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that all their bits can be used."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string array and the n + 1 offsets of its texts.
    NULL texts are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    wide = pa.types.is_large_string(texts.type)
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]] if buffers[2] is not None and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes each (one longer text alone)."""
    out, start = [], 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        out.append((start, end))
        start = end
    return out


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of byte codes times powers of a base, and the inverse powers.

    ``(total[b] - total[a]) * shift[a]`` is the polynomial hash of bytes a to b.
    """
    total = np.zeros(len(data) + 1, np.uint64)
    powers, shift = np.full(len(data), _BASE), np.full(len(data), _INVERSE)
    powers[:1] = shift[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(shift, out=shift)
    np.cumsum(powers * _BYTE_CODES[data], out=total[1:])
    return total, shift


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased), and each text's n + 1 word offsets.

    A word is a run of bytes outside ``separators``; it never crosses texts.
    """
    inside = ~separators[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = inside[tails]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total, shift = byte_sums(_LOWER[data])
    return mix((total[last] - total[first]) * shift[first]), np.searchsorted(first, offsets)
