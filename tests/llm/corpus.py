"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = "count place word bits copy size key shard score node draw start content variant ids group_size _salt".split()


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a cached two-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, schema).coalesce(2)
    ).persist()


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create documents with IDs starting at 0, plus a duplicate and a null-ID copy of the first row."""
    rows = list(enumerate(texts))
    return table(
        spark,
        rows + rows[:1] + [(None, text) for text in texts[:1]],
        "doc_id long, text string",
    )


def by_id(rows: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    collected_rows = rows.collect()
    assert len({row[0] for row in collected_rows}) == len(collected_rows)
    return {row[0]: row for row in collected_rows}
