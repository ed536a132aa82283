"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Sorted suffixes that share a prefix form a longest common prefix (LCP) interval. The intervals nest into
a tree, which is traversed bottom-up in one pass with a stack. An interval's prefix is right-maximal. It is
a maximal repeat if it is also left-maximal, i.e. its suffixes are not all preceded by the same byte.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from airlag.llm.arrays import SpanHasher, is_run_start, concat_ranges


def common_prefix(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    differing_bits = (
        int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    ).bit_length()
    return length - (differing_bits + 7) // 8


def left_diverse_intervals(
    lcp_array: list[int], preceding: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, start rank, end rank) for each LCP interval whose suffixes have differing preceding symbols.

    `lcp_array` holds the LCP length of each pair of adjacent suffixes, and `preceding` the symbol before each suffix.
    """
    stack, last_change_rank = [(0, 0)], 0
    for rank, lcp in enumerate([*lcp_array, 0]):
        if rank and preceding[rank] != preceding[rank - 1]:
            last_change_rank = rank
        start_rank = rank
        while stack[-1][0] > lcp:
            interval_lcp, start_rank = stack.pop()
            if last_change_rank > start_rank:
                yield interval_lcp, start_rank, rank + 1
        if stack[-1][0] < lcp:
            stack.append((lcp, start_rank))


def _buckets(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[list[list[int]]]:
    """Yield buckets of suffixes as (start, end, preceding symbol), grouped by the hash of their first `min_length` bytes.

    No interval with an LCP of at least `min_length` spans two buckets, so each can be sorted independently.
    A bucket whose suffixes are all preceded by the same byte has no left-diverse interval and is skipped.
    """
    counts = np.maximum(np.diff(offsets) - min_length + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    preceding = np.where(
        starts == offsets[text_indices], -1 - text_indices, data[starts - 1]
    )
    hashes = SpanHasher(data).between(starts, starts + min_length)
    order = np.argsort(hashes)
    boundaries = np.append(np.flatnonzero(is_run_start(hashes[order])), len(order))
    min_preceding, max_preceding = (
        ufunc.reduceat(preceding[order], boundaries[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    bucket_sizes = np.diff(boundaries)
    order = order[np.repeat(min_preceding != max_preceding, bucket_sizes)]
    suffixes = np.column_stack(
        [starts[order], offsets[text_indices[order] + 1], preceding[order]]
    )
    for start, end in pairwise(
        [0, *np.cumsum(bucket_sizes[min_preceding != max_preceding]).tolist()]
    ):
        yield suffixes[start:end].tolist()


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield the length and all start positions of each maximal repeat of at least `min_length` bytes.

    `data` holds concatenated texts, delimited by `offsets`. Repeats never cross text boundaries.
    """
    content = data.tobytes()
    for bucket in _buckets(data, offsets, min_length):
        suffixes, starts, preceding = zip(
            *sorted(
                (content[start:end], start, symbol) for start, end, symbol in bucket
            )
        )
        lcp_array = [common_prefix(left, right) for left, right in pairwise(suffixes)]
        for length, start_rank, end_rank in left_diverse_intervals(
            lcp_array, preceding
        ):
            if length >= min_length:
                yield length, list(starts[start_rank:end_rank])
