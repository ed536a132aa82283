"""Extend repeats found within short segments to full passages.

An occurrence has a `repeat_id`, `length`, `doc_id` and `start`. A passage may occur in a large
fraction of all documents, so its occurrences are only aggregated, never collected into one task.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlag.llm.relational import salted_join_groups, split_by_bitmap_filter, stored
from airlag.llm.suffix_array import common_prefix
from airlag.llm.tasks import map_batches

_SIDES = ("before", "after")
_CONTEXT_GROWTH_FACTOR = 32


def merge_spans(spans: DataFrame, keys: list[str], *extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per key, returning `keys`, `start`, `end` and any `extra_aggs`."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    follows_gap = F.col("start") > F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", follows_gap)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs)
        .drop("run")
    )


def _join_repeat_groups(occurrences: DataFrame, groups: DataFrame) -> DataFrame:
    return salted_join_groups(
        occurrences,
        stored(groups, "repeat-groups"),
        "repeat_id",
        F.struct("doc_id", "start"),
    )


def _merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats whose occurrences differ only by a constant offset, keeping the first repeat's id.

    Each repeat's occurrences are fingerprinted by a 128-bit hash of their positions relative to the earliest one.
    """
    earliest = F.min(F.struct("doc_id", "start")).alias("first")
    with_earliest = _join_repeat_groups(
        occurrences,
        occurrences.groupBy("repeat_id").agg(
            earliest, F.count("*").alias("group_size")
        ),
    )
    offset = F.col("start") - F.col("first.start")
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "doc_id", offset)) for seed in range(2))
    )
    fingerprints = with_earliest.groupBy(
        "repeat_id", "length", "first", "group_size"
    ).agg(fingerprint.alias("layout"))

    first_spans = fingerprints.select(
        "*", "first.*", (F.col("first.start") + F.col("length")).alias("end")
    )
    first_repeat_id = F.min(F.struct("start", "repeat_id"))["repeat_id"].alias(
        "repeat_id"
    )
    merged = merge_spans(
        first_spans, ["layout", "group_size", "doc_id"], first_repeat_id
    )
    merged = merged.select(
        "repeat_id", "group_size", (F.col("end") - F.col("start")).alias("length")
    )
    return stored(
        _join_repeat_groups(occurrences.drop("length"), merged).select(
            *occurrences.columns
        ),
        "united-repeats",
    )


def _extract_contexts(batch: pa.RecordBatch, reach: int) -> dict:
    """Extract up to `reach` bytes on either side of each occurrence, with the left context reversed."""
    columns = {"repeat_id": [], "before": [], "after": []}
    for text, spans in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
        for span in spans:
            start = span["start"]
            end = span["start"] + span["length"]
            columns["repeat_id"].append(span["repeat_id"])
            columns["before"].append(text[max(start - reach, 0) : start][::-1])
            columns["after"].append(text[end : end + reach])
    return columns


def _common_context_lengths(batch: pa.RecordBatch) -> dict:
    lcp_lengths = {
        side: [common_prefix(*bounds) for bounds in batch[side].to_pylist()]
        for side in _SIDES
    }
    return {
        "repeat_id": batch["repeat_id"],
        "group_size": batch["group_size"],
        **lcp_lengths,
    }


def _extend_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each repeat in both directions as far as all its occurrences match.

    The common prefix of all contexts equals that of their lexicographic minimum and maximum. Only
    repeats that match across a full context are read again, with a larger context size.
    """
    columns = occurrences.columns
    completed = occurrences.limit(0)
    reach = _CONTEXT_GROWTH_FACTOR
    left_length, right_length = map(F.col, _SIDES)
    context_bounds = [F.array(F.min(side), F.max(side)).alias(side) for side in _SIDES]
    while not occurrences.isEmpty():
        spans = F.collect_list(F.struct("repeat_id", "start", "length")).alias("places")
        matched_texts = split_by_bitmap_filter(texts, occurrences)[0].join(
            occurrences.groupBy("doc_id").agg(spans), "doc_id"
        )
        extract = partial(_extract_contexts, reach=reach)
        contexts = map_batches(
            matched_texts,
            extract,
            "repeat_id string, before binary, after binary",
            "text",
        )
        groups = contexts.groupBy("repeat_id").agg(
            F.count("*").alias("group_size"), *context_bounds
        )
        extensions = map_batches(
            groups,
            _common_context_lengths,
            "repeat_id string, group_size long, before long, after long",
        )

        updates = {
            "start": F.col("start") - left_length,
            "length": left_length + F.col("length") + right_length,
        }
        extended = stored(
            _join_repeat_groups(occurrences, extensions).withColumns(updates),
            "grown-repeats",
        )
        needs_more_context = F.greatest(left_length, right_length) == reach
        completed = completed.union(
            extended.filter(~needs_more_context).select(*columns)
        )
        occurrences = extended.filter(needs_more_context).select(*columns)
        reach = reach * _CONTEXT_GROWTH_FACTOR
    return completed


def expand_to_maximal_repeats(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Expand each repeat to the maximal repeat with the same occurrences, and deduplicate the results.

    The input must include every occurrence of each repeat.
    """
    return _merge_overlapping_repeats(
        _extend_repeats(
            _merge_overlapping_repeats(stored(occurrences, "occurrences")), texts
        )
    )
