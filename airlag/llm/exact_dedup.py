"""Exact deduplication in stages: compare lengths, then prefix hashes, then full-content hashes.

Each stage keeps only the documents that still have a potential duplicate. Text is never shuffled, and
only candidates that pass the two cheap stages are normalised again and hashed in full.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.llm.relational import (
    WHITE_SPACE_CHARS,
    salted_join_groups,
    deduplicate_by_id,
    split_by_bitmap_filter,
    stored,
    text_or_empty,
)


def without_blanks(text: Column) -> Column:
    return F.regexp_replace(text, f"[{WHITE_SPACE_CHARS}]", "")


def _filter_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Keep rows whose `keys` occur more than once. Anti-joining on the ids of unique rows avoids hot-key skew."""
    groups = df.groupBy(*keys).agg(
        F.count("*").alias("members"), F.min("doc_id").alias("doc_id")
    )
    return df.join(
        groups.filter(F.col("members") == 1).select("doc_id"), "doc_id", "left_anti"
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_blanks,
    prefix_bytes: int = 64,
) -> DataFrame:
    """Group documents by normalised text and return `doc_id`, `keep_id`, `group_size` and `kept`.

    Each group keeps the document with the longest original text in code points, with ties broken
    by smallest id. Null text is treated as empty, and empty texts match each other. Rows with a null
    id are dropped, and duplicate ids are counted once. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    content = normalise(text_or_empty()).cast("binary")
    fingerprints = docs.select(
        "doc_id",
        F.length(text_or_empty()).alias("characters"),
        content.alias("content"),
    ).select(
        "doc_id",
        "characters",
        F.length("content").alias("length"),
        F.xxhash64(F.substring("content", 1, prefix_bytes)).alias("prefix_hash"),
    )
    fingerprints = stored(fingerprints, "text-outlines")
    candidates = stored(
        _filter_duplicate_keys(
            _filter_duplicate_keys(fingerprints, "length"), "length", "prefix_hash"
        ),
        "possible-copies",
    )

    full_hashes = split_by_bitmap_filter(docs, candidates)[0].select(
        "doc_id", F.unhex(F.sha2(content, 256)).alias("full_hash")
    )
    hashed_candidates = stored(
        candidates.select("doc_id", "characters").join(full_hashes, "doc_id"),
        "full-hashes",
    )
    groups = hashed_candidates.groupBy("full_hash").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(-F.col("characters"), "doc_id"))["doc_id"].alias("keep_id"),
    )
    groups = stored(groups.filter(F.col("group_size") > 1), "copy-groups")
    duplicates = salted_join_groups(
        hashed_candidates.select("doc_id", "full_hash"),
        groups,
        "full_hash",
        F.col("doc_id"),
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )
