"""Find and remove long repeated passages with suffix arrays.

The suffix array of a corpus does not fit in one task. Texts are therefore split into segments, keyed so
that all copies of a passage go to the same shard (see `segments`). Each shard scans an enhanced suffix
array of its distinct segments for maximal repeats (see `suffix_array`). Hashes are only used for
partitioning; matches are verified by comparing bytes.
To list repeats, the matches are then extended across segment boundaries (see `passages`), and longer
repeats shared by only a subset of their occurrences are added (see `nested_repeats`).

All functions treat text as UTF-8 bytes and null text as empty. Repeats may overlap and may occur within
one document, but never span documents. Rows with a null id are dropped, rows are deduplicated by id,
and empty input produces empty output.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.llm.arrays import flatten_to_bytes
from airlag.llm.nested_repeats import find_nested_repeats
from airlag.llm.passages import merge_spans, expand_to_maximal_repeats
from airlag.llm.relational import (
    left_join_by_id,
    salted_join_groups,
    deduplicate_by_id,
    stored,
)
from airlag.llm.segments import find_repeat_candidates
from airlag.llm.suffix_array import find_maximal_repeats
from airlag.llm.tasks import as_bytes, map_batches, map_shards

_SHARD_BYTES = 2 << 20
_MATCH_SCHEMA = "variant binary, group_size long, finds array<struct<offset: long, length: long, repeat_id: string>>"

# Maps a shard's bytes and its maximal repeats to (position, length, repeat id) tuples.
_OccurrenceSelector = Callable[
    [np.ndarray, Iterator[tuple[int, list[int]]]], Iterator[tuple[int, int, str | None]]
]


def _all_occurrences(
    data: np.ndarray, repeats: Iterator
) -> Iterator[tuple[int, int, str]]:
    for length, starts in repeats:
        repeat_id = hashlib.sha256(data[starts[0] : starts[0] + length]).hexdigest()
        yield from ((start, length, repeat_id) for start in starts)


def _outermost_occurrences(
    data: np.ndarray, repeats: Iterator
) -> Iterator[tuple[int, int, None]]:
    """Yield the occurrences not contained in another. They cover the same bytes as the full set."""
    max_length_by_start = {}
    for length, starts in repeats:
        for start in starts:
            # The scan yields an interval before its enclosing intervals, whose repeats are shorter.
            max_length_by_start.setdefault(start, length)
    covered_end = 0
    for start, length in sorted(max_length_by_start.items()):
        if start + length > covered_end:
            covered_end = start + length
            yield start, length, None


def _scan_shard(shard: pa.Table, min_bytes: int, report: _OccurrenceSelector) -> dict:
    # Append one extra copy of each repeated variant to represent all its other occurrences.
    repeated_variants = shard.filter(shard["repeated"])
    data, offsets = flatten_to_bytes(
        pa.concat_tables([shard, repeated_variants])["content"].combine_chunks()
    )
    occurrences = list(report(data, find_maximal_repeats(data, offsets, min_bytes)))
    row_indices = (
        np.searchsorted(offsets, [start for start, _, _ in occurrences], "right") - 1
    ).tolist()
    matches_by_row = defaultdict(list)
    row_offsets = offsets.tolist()
    for row_index, (start, length, repeat_id) in zip(row_indices, occurrences):
        if row_index < len(shard):
            matches_by_row[row_index].append(
                (start - row_offsets[row_index], length, repeat_id)
            )
    matched_rows = shard.select(["variant", "group_size"]).take(
        pa.array(matches_by_row, pa.int64())
    )
    return {
        "variant": matched_rows["variant"],
        "group_size": matched_rows["group_size"],
        "finds": list(matches_by_row.values()),
    }


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return as_bytes(deduplicate_by_id(docs.select("doc_id", "text")))


def _find_occurrences(
    texts: DataFrame, min_bytes: int, key_variants: int, report: _OccurrenceSelector
) -> DataFrame:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    variants, locations = find_repeat_candidates(texts, min_bytes, key_variants)
    num_shards = max(
        math.ceil(variants.agg(total(F.length("content"))).first()[0] / _SHARD_BYTES), 1
    )
    scan = partial(_scan_shard, min_bytes=min_bytes, report=report)
    matches = stored(
        map_shards(variants, scan, _MATCH_SCHEMA, "key", num_shards), "repeats"
    )
    occurrences = salted_join_groups(
        locations, matches, "variant", F.struct("doc_id", "start")
    )
    occurrences = occurrences.select(
        "doc_id", "start", "stride", "copies", F.inline("finds")
    )
    return occurrences.withColumn("start", F.col("start") + F.col("offset"))


def covering_groups(
    docs: DataFrame, min_bytes: int = 400, key_variants: int = 4096
) -> DataFrame:
    """Return a subset of `repeat_groups` that covers every repeated byte, with all occurrences of each group.

    If every segment of a repeat also occurs outside it, the repeat appears only through the groups of its parts.
    This keeps the output small for periodic texts and large clusters of near duplicates.
    """
    starts = F.sequence(
        "start", F.col("start") + (F.col("copies") - 1) * F.col("stride"), "stride"
    )
    texts = _prepare_texts(docs)
    occurrences = _find_occurrences(texts, min_bytes, key_variants, _all_occurrences)
    return expand_to_maximal_repeats(
        occurrences.select(
            "repeat_id", "length", "doc_id", F.explode(starts).alias("start")
        ),
        texts,
    )


def repeat_groups(
    docs: DataFrame, min_bytes: int = 400, key_variants: int = 4096
) -> DataFrame:
    """Return one row per occurrence of every maximal repeat: `repeat_id`, `length`, `doc_id` and `start`.

    Each group lists all occurrences in the corpus and cannot be extended left or right, regardless of
    its length. Its id is the SHA-256 of its bytes. Repeats nest, so a single run of n identical bytes
    produces about n * n / 2 rows; use `covering_groups` for more compact output.
    """
    return find_nested_repeats(
        covering_groups(docs, min_bytes, key_variants), _prepare_texts(docs), min_bytes
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, key_variants: int = 4096
) -> DataFrame:
    """Return the merged byte spans covered by maximal repeats of at least `min_bytes`: `doc_id`, `start`, `end`."""
    end = F.col("start") + (F.col("copies") - 1) * F.col("stride") + F.col("length")
    spans = _find_occurrences(
        _prepare_texts(docs), min_bytes, key_variants, _outermost_occurrences
    )
    return merge_spans(spans.select("doc_id", "start", end.alias("end")), ["doc_id"])


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, key_variants: int = 4096
) -> DataFrame:
    """Remove every occurrence of each repeat, returning `doc_id`, the sorted `removed` spans and the `kept` bytes.

    Spans are byte offsets, so `kept` may contain partial UTF-8 characters.
    """

    def remove_spans(batch: pa.RecordBatch) -> dict:
        removed_spans = [spans or [] for spans in batch["removed"].to_pylist()]
        kept_bytes = []
        for text, spans in zip(batch["text"].to_pylist(), removed_spans):
            boundaries = [
                0,
                *(boundary for span in spans for boundary in span.values()),
                len(text),
            ]
            kept_bytes.append(
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            )
        return {"doc_id": batch["doc_id"], "removed": removed_spans, "kept": kept_bytes}

    spans = find_repeated_spans(docs, min_bytes, key_variants).groupBy("doc_id")
    spans = stored(
        spans.agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed")
        ),
        "removed-spans",
    )
    texts = left_join_by_id(_prepare_texts(docs), spans)
    return map_batches(
        texts,
        remove_spans,
        "doc_id long, removed array<struct<start: long, end: long>>, kept binary",
        "text",
    )
