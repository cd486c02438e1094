"""Words of whole batches of texts as hashes, computed on arrays.

A word is a run of bytes other than ``\\x20`` and ``\\x09-\\x0D``, with A-Z in
lower case.  Equal words have equal 64-bit hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Words in text order: hash, row of the text, and byte range in the batch."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # of each row's words: row i has words bounds[i] to bounds[i + 1]


def in_bounded_slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``most`` bytes; one row is never cut."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, side="right"))
        yield batch.slice(at, max(end, at + 1) - at)
        at = max(end, at + 1)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    hashes = hashes ^ hashes >> np.uint64(30)
    hashes = hashes * np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> np.uint64(31)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64))])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array) -> Words:
    """The words of a column of texts."""
    data, offsets = text_bytes(texts)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    after_word = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    before_word = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~after_word | begins[:-1]))
    ends = np.flatnonzero(inside & (~before_word | begins[1:])) + 1
    lowered = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    size = max(SLICE_BYTES * 2, 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lowered.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
    bounds = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(hashes, rows, starts, ends, bounds)


def rolling_sums(hashes: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any span of words follows."""
    size = max(SLICE_BYTES * 2, 1 << len(hashes).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, size)[: len(hashes)])])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of words; equal spans have equal hashes wherever they lie."""
    size = max(SLICE_BYTES * 2, 1 << (len(sums) - 1).bit_length())
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])
