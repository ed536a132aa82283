"""Split a corpus into short segments so that all copies of any byte window share a key.

A window's anchor is its minimizer: the substring with the smallest hash among those a quarter of its
length. Consecutive windows with the same anchor form a segment, keyed by that hash. A window's key
therefore depends only on its content, and a segment with a unique key contains no repeated window.

A segment's first window begins at `start`, `lead` bytes before the anchor. In periodic text, identical
segments are run-length encoded: one row represents `copies` segments, spaced `stride` bytes apart.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.llm.arrays import SpanHasher, is_run_start
from airlag.llm.relational import salted_join_groups, split_by_bitmap_filter, stored
from airlag.llm.tasks import map_batches
from airlag.operators.lookup import join_lookup

_FIELDS = ("key", "start", "lead", "stride", "copies")
_SCHEMA = ", ".join(f"{name} long" for name in ("doc_id", *_FIELDS))
_WINDOW_BATCH_SIZE = 1 << 17
_POSITION_MASK = (1 << 24) - 1
_FAN_OUT = 8


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _anchor_bytes(window_size: int) -> int:
    return math.ceil(window_size / 4)


def segment_text(text: bytes, window_size: int) -> np.ndarray:
    """Return the text's segments as rows of (key, start, lead, stride, copies). Each segment has `stride` windows."""
    data = np.frombuffer(text, np.uint8)
    anchor_size = _anchor_bytes(window_size)
    chunk_segments = []
    if len(data) < window_size:
        return np.zeros((0, len(_FIELDS)), np.int64)
    for offset in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + window_size - 1]
        hashes = SpanHasher(chunk).between(
            slice(len(chunk) - anchor_size + 1), slice(anchor_size, None)
        )
        anchors = _sliding_minimum(
            hashes & ~_POSITION_MASK | np.arange(len(hashes)),
            window_size - anchor_size + 1,
        )
        starts = np.flatnonzero(is_run_start(anchors))
        anchors = anchors[starts] & _POSITION_MASK
        chunk_segments.append((hashes[anchors], offset + starts, offset + anchors))
    segments = np.hstack(chunk_segments)
    keys, starts, anchors = segments[:, is_run_start(segments[2])]
    ends = np.append(starts[1:], len(data) - window_size + 1)

    is_new_run = is_run_start(keys)
    for i in np.flatnonzero(~is_new_run):
        is_new_run[i] = (
            text[starts[i - 1] : ends[i - 1] + window_size - 1]
            != text[starts[i] : ends[i] + window_size - 1]
        )
    copies = np.bincount(np.cumsum(is_new_run))[1:]
    return np.vstack(
        [
            np.array([keys, starts, anchors - starts, ends - starts])[:, is_new_run],
            copies,
        ]
    ).T


def _find_duplicate_key_segments(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the segments whose key occurs more than once. `content` is extracted only for these segments."""

    def compute_segment_metadata(batch: pa.RecordBatch) -> dict:
        segments = [
            segment_text(text, window_size) for text in batch["text"].to_pylist()
        ]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, segments)))
        return {"doc_id": doc_ids, **dict(zip(_FIELDS, np.vstack(segments).T))}

    def extract_content(batch: pa.RecordBatch) -> dict:
        row_indices = pc.list_parent_indices(batch["segments"])
        doc_texts = batch["text"].to_pylist()
        fields = dict(zip(_FIELDS, batch["segments"].flatten().flatten()))
        locations = zip(
            row_indices.to_pylist(),
            fields["start"].to_pylist(),
            fields["stride"].to_pylist(),
        )
        content = [
            doc_texts[row_index][start : start + stride + window_size - 1]
            for row_index, start, stride in locations
        ]
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            **fields,
            "content": content,
        }

    segment_metadata = stored(
        map_batches(texts, compute_segment_metadata, _SCHEMA, "text"),
        "segment-outlines",
    )
    key_counts = segment_metadata.groupBy("key").agg(
        F.sum("copies").alias("group_size")
    )
    key_counts = stored(key_counts.filter(F.col("group_size") > 1), "shared-keys")
    candidates = salted_join_groups(
        segment_metadata, key_counts, "key", F.struct("doc_id", "start")
    )
    doc_segments = stored(
        candidates.groupBy("doc_id").agg(
            F.collect_list(F.struct(*_FIELDS)).alias("segments")
        ),
        "wanted",
    )
    return map_batches(
        split_by_bitmap_filter(texts, doc_segments)[0].join(doc_segments, "doc_id"),
        extract_content,
        f"{_SCHEMA}, content binary",
        "text",
    )


def _refine_segments(
    segments: DataFrame, window_size: int, max_windows: int
) -> DataFrame:
    """Split segments into runs of at most `max_windows` windows, and rehash each key with the bytes those windows share."""
    lead = F.col("lead")
    last_lead = lead - (F.length("content") - window_size)
    min_lead = F.col("run") * max_windows
    run_first_lead = F.least(lead, min_lead + max_windows - 1)
    run_last_lead = F.greatest(last_lead, min_lead)
    shared_bytes = F.substring(
        "content", lead - min_lead + 1, window_size - max_windows + 1
    )
    return segments.withColumn(
        "run",
        F.explode(
            F.sequence(F.floor(last_lead / max_windows), F.floor(lead / max_windows))
        ),
    ).select(
        "doc_id",
        F.xxhash64("key", "run", shared_bytes).alias("key"),
        (F.col("start") + lead - run_first_lead).alias("start"),
        run_first_lead.alias("lead"),
        "stride",
        "copies",
        F.substring(
            "content",
            lead - run_first_lead + 1,
            run_first_lead - run_last_lead + window_size,
        ).alias("content"),
    )


def find_repeat_candidates(
    texts: DataFrame, window_size: int, key_variants: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments that may contain a repeat, and their locations.

    The first DataFrame has `variant`, `key`, `content`, `group_size` (row count in the second) and a
    `repeated` flag; the second has `variant`, `doc_id`, `start`, `stride` and `copies`. A passage shared
    by many documents is one variant, but the segments at its boundaries differ in each document. Keys
    with more than `key_variants` variants are therefore refined, if necessary down to single windows,
    which are identical within a key.
    """
    segments = _find_duplicate_key_segments(texts, window_size)
    max_windows = window_size - _anchor_bytes(window_size) + 1
    variant_id = F.unhex(
        F.sha2(F.concat(F.lpad(F.hex("key"), 16, "0").cast("binary"), "content"), 256)
    )
    variant_dfs, location_dfs = [], []
    while True:
        segments = stored(segments.withColumn("variant", variant_id), "segments")
        location_dfs.append(
            segments.select("variant", "doc_id", "start", "stride", "copies")
        )
        variants = segments.groupBy("variant", "key", "content")
        variants = variants.agg(
            F.count("*").alias("group_size"), (F.sum("copies") > 1).alias("repeated")
        )
        variants = stored(variants, "variants")
        hot_keys = stored(
            variants.groupBy("key").count().filter(F.col("count") > key_variants),
            "crowded-keys",
        )
        if max_windows == 1 or hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, variant_dfs, variants), reduce(
                DataFrame.union, location_dfs
            )
        flagged_variants = join_lookup(variants, hot_keys, ["key"], spread_by="variant")
        variant_dfs.append(
            flagged_variants.filter(F.col("count").isNull()).drop("count")
        )
        max_windows = math.ceil(max_windows / _FAN_OUT)
        segments = _refine_segments(
            join_lookup(segments, hot_keys, ["key"], spread_by="doc_id", how="inner"),
            window_size,
            max_windows,
        )
