"""Top-N selection and deduplication by key.

Spark pushes a small limit on `row_number` down to each map task, before the shuffle. Each task
therefore shuffles at most `n` rows per group, regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int,
    place: str = "place",
) -> DataFrame:
    """Return the top `n` (at most 1,000) rows of each group, numbered from 1."""
    ranked_df = df.withColumn(
        place, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(place) <= n)


def top_n(
    df: DataFrame, order_by: Sequence[str | Column], n: int, place: str = "place"
) -> DataFrame:
    """Return the top `n` rows overall, numbered from 1."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(place, F.row_number().over(Window.orderBy(*order_by)))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `version_cols`, compared column by column."""
    # Sorting by the key's hash first resolves nearly all comparisons with a single long.
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    latest_df = top_per_group(
        hashed_df,
        ["_key_hash", *keys],
        [F.desc(column) for column in version_cols],
        1,
        "_place",
    )
    return latest_df.drop("_key_hash", "_place")
