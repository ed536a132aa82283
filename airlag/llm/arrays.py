"""Vectorised helpers for processing multiple spans of an array."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n strings and their n + 1 boundary offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


class SpanHasher:
    """Computes the 64-bit polynomial hash of any span of an unsigned integer array in constant time."""

    def __init__(self, values: np.ndarray):
        bits = max(len(values).bit_length(), 19)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_HASH_BASE, bits)[: len(values)], out=self._sums[1:])
        self._inverses = _powers(_HASH_BASE_INVERSE, bits)

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= self._inverses[starts]
        hashes ^= hashes >> 32
        hashes *= np.uint64(_HASH_BASE)
        return hashes.view(np.int64)
