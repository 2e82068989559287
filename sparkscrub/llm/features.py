"""Hashed features of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def character_ngrams(text: str, sizes: tuple[int, ...], buckets: int) -> np.ndarray:
    """Shares of the hashed runs of ``sizes`` letters in a text, lower-cased, in ``buckets`` bins.

    Everything but letters counts as one space between words.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    letter = ((codes >= 97) & (codes <= 122)) | ((codes >= 0xC0) & (codes != 0xD7) & (codes != 0xF7) & (codes < 0x2000))
    letter |= codes >= 0x2C00
    codes = np.where(letter, codes, np.uint64(32))
    codes = codes[letter | np.append(letter[1:], False)]
    counts = np.zeros(buckets, np.float32)
    hashed = np.zeros(len(codes), np.uint64)
    for size in range(1, max(sizes) + 1):
        if len(codes) < size:
            break
        hashed = hashed[: len(codes) - size + 1] * MIX + codes[size - 1 :]
        if size in sizes:
            bins = (mixed(hashed) % np.uint64(buckets)).astype(np.int64)
            counts += np.bincount(bins, minlength=buckets)
    return counts / max(1.0, float(np.sqrt((counts**2).sum())))


def parts_by_size(batch: pa.RecordBatch, column: int, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts whose texts in ``column`` hold at most ``most`` bytes, or a single longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < batch.num_rows:
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(low, high - low)
        low = high
