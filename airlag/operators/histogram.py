"""Equal-width histograms with a range derived from the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.operators.lookup import join_lookup


def histogram(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    num_bins: int,
    counts: dict[str, Column],
) -> DataFrame:
    """Return `num_bins` rows per group with `bin`, `bin_start`, `bin_end` and the sum of each of `counts`.

    The bins span the group's minimum to maximum `value_col`, with the maximum in the last bin. If the
    two are equal, the range is padded by 0.5 on each side. Empty bins are included.
    """
    padding = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    span = F.struct(
        (F.min(value_col) - padding).alias("low"),
        (F.max(value_col) + padding).alias("high"),
    ).alias("span")
    if group_cols:
        df = join_lookup(
            df, df.groupBy(*group_cols).agg(span), group_cols, spread_by=value_col
        )
    else:
        df = df.withColumn("span", df.agg(span).scalar())

    low = F.col("low")
    width = F.col("high") - F.col("low")
    assigned_bin = F.least(
        F.floor(num_bins * (F.col(value_col) - low) / width), F.lit(num_bins - 1)
    )
    bin_counts_df = (
        df.select("*", "span.*")
        .groupBy(*group_cols, "low", "high", assigned_bin.alias("filled_bin"))
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )

    bin_index = F.col("bin")
    return (
        bin_counts_df.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
        )
        .groupBy(
            *group_cols,
            bin_index,
            (low + bin_index * width / num_bins).alias("bin_start"),
            (low + (bin_index + 1) * width / num_bins).alias("bin_end"),
        )
        .agg(
            *(
                F.sum(
                    F.when(bin_index == F.col("filled_bin"), F.col(name)).otherwise(0)
                ).alias(name)
                for name in counts
            )
        )
    )
