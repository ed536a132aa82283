"""Bounded training samples, selected by content hash so they are reproducible across runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.llm.relational import stored
from airlag.operators.lookup import join_lookup
from airlag.operators.ranking import top_per_group


def sampling_hash(*columns: str) -> Column:
    """Hash `columns` into a `draw` column uniformly distributed over the non-negative 64-bit integers."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1).alias("draw")


def is_sample_candidate(k: int, row_count: Column) -> Column:
    """Check whether `draw` has a non-negligible chance of being among the `k` lowest of `row_count` hashes."""
    return F.col("draw") / 2.0**63 * row_count <= 2 * k + 100


def bottom_k_sample(df: DataFrame, group_col: str, k: int) -> DataFrame:
    """Return the `k` rows with the lowest `draw` in each group, with their rank in `place`.

    A pre-filter limits ranking to roughly `2 * k` rows per group.
    """
    df = stored(df, "draws")
    with_counts = join_lookup(
        df, df.groupBy(group_col).count(), [group_col], spread_by="draw", how="inner"
    )
    return top_per_group(
        with_counts.filter(is_sample_candidate(k, F.col("count"))).drop("count"),
        [group_col],
        ["draw"],
        k,
    )
