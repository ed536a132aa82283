"""Find all left-diverse intervals nested within the outermost longest common prefix (LCP) intervals.

An interval can only be left-diverse if its enclosing interval is, so only the suffixes of outermost
maximal repeats need sorting. The sort is range-partitioned, so no task has to collect a whole interval.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.llm.relational import salted_join_groups, split_by_bitmap_filter, stored
from airlag.llm.suffix_array import common_prefix
from airlag.llm.tasks import map_batches
from airlag.operators.running import with_row_number


def _sort_suffixes(starts: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `suffix` at each start offset, its global rank (`place`) and its preceding byte (`before`), if any."""
    start = F.col("start")
    suffix = F.substring("text", start + 1, F.length("text")).alias("suffix")
    prev_byte = F.substring("text", start, F.least(start, F.lit(1))).alias("before")
    suffixes = (
        split_by_bitmap_filter(texts, starts)[0]
        .join(starts, "doc_id")
        .select("doc_id", "start", suffix, prev_byte)
    )
    return with_row_number(suffixes, [], ["suffix", "doc_id", "start"]).select(
        *suffixes.columns, "place"
    )


def _common_prefix_lengths(suffixes: DataFrame) -> DataFrame:
    """Compute the LCP length in bytes (`shared`) between the suffix at each rank (`place`) and the next."""

    def compute_lcp(batch: pa.RecordBatch) -> dict:
        lcp_lengths = map(
            common_prefix, batch["suffix"].to_pylist(), batch["next"].to_pylist()
        )
        return {"place": batch["place"], "shared": list(lcp_lengths)}

    next_suffixes = suffixes.select(
        (F.col("place") - 1).alias("place"), F.col("suffix").alias("next")
    )
    adjacent_pairs = suffixes.select("place", "suffix").join(next_suffixes, "place")
    return stored(
        map_batches(adjacent_pairs, compute_lcp, "place long, shared long", "suffix"),
        "common-prefixes",
    )


def _has_distinct_bytes(byte_col: str) -> Column:
    """Check whether a group's bytes differ. An empty value marks a text boundary and always counts as distinct."""
    return (F.min(byte_col) != F.max(byte_col)) | (F.length(F.min(byte_col)) == 0)


def find_nested_repeats(
    starts: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Find every occurrence of every maximal repeat, given the `doc_id` and `start` of the outermost repeats."""
    suffixes = _sort_suffixes(
        stored(starts.select("doc_id", "start").distinct(), "repeat-starts"), texts
    )
    pair_ranks = F.explode(F.array("place", F.col("place") + 1)).alias("place")
    lcp_lengths = (
        _common_prefix_lengths(suffixes)
        .filter(F.col("shared") >= min_bytes)
        .select(pair_ranks, "shared")
    )
    suffixes = suffixes.join(
        lcp_lengths.groupBy("place").agg(F.collect_set("shared").alias("shared")),
        "place",
    )
    suffixes = suffixes.withColumn(
        "opening", F.xxhash64(F.substring("suffix", 1, min_bytes))
    )

    # An interval's depth is the LCP length of some adjacent pair within it, and is bounded by the longest text.
    depths = suffixes.select("opening", F.explode("shared").alias("depth")).groupBy(
        "opening"
    )
    depths = stored(
        depths.agg(
            F.collect_set("depth").alias("depths"), F.count("*").alias("group_size")
        ),
        "depths",
    )
    repeat_id = F.sha2(F.substring("suffix", 1, F.col("length")), 256).alias(
        "repeat_id"
    )
    next_byte = F.substring("suffix", F.col("length") + 1, 1).alias("after")
    prefixes = (
        salted_join_groups(suffixes, depths, "opening", F.col("place"))
        .withColumn(
            "length",
            F.explode(F.filter("depths", lambda depth: depth <= F.array_max("shared"))),
        )
        .select(repeat_id, "length", "doc_id", "start", "before", next_byte)
    )
    prefixes = stored(prefixes, "shared-prefixes")

    is_maximal = (
        (F.count("*") > 1)
        & _has_distinct_bytes("before")
        & _has_distinct_bytes("after")
    ).alias("is_maximal")
    groups = (
        prefixes.groupBy("repeat_id")
        .agg(F.count("*").alias("group_size"), is_maximal)
        .filter("is_maximal")
    )
    occurrences = salted_join_groups(
        prefixes,
        stored(groups, "repeat-groups"),
        "repeat_id",
        F.struct("doc_id", "start"),
    )
    return occurrences.select("repeat_id", "length", "doc_id", "start")
