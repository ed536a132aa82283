"""Profile the numeric columns of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import finite_or_null, null_to_zero
from airlag.operators.projection import stack_variants
from airlag.operators.quantiles import (
    QUARTILES,
    SKETCH_ACCURACY,
    quartiles,
    value_ranks,
)
from airlag.schema import MEASURES, NUMERIC_FIELDS
from airlag.sources.datasets import read_table


def _nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: finite_or_null(F.col(name).cast("double")) for name in columns}
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics and exact quartiles per column. Non-finite values count as missing."""
    values_df = _nullify_non_finite(df, columns).select(
        F.posexplode(F.array(*columns)).alias("column", "value")
    )
    ranks_df = value_ranks(values_df, ["column"], "value")

    value, count = F.col("value"), F.col("rows")
    means_df = ranks_df.groupBy("column").agg(
        (F.sum(value * count) / F.sum(count)).alias("mean")
    )
    stats_df = (
        ranks_df.join(F.broadcast(means_df), "column")
        .groupBy("column", "mean")
        .agg(
            F.sum(count).alias("present"),
            F.sqrt(
                F.try_divide(
                    F.sum(count * (value - F.col("mean")) ** 2), F.sum(count) - 1
                )
            ).alias("std"),
            F.min(value).alias("min_value"),
            *quartiles("value"),
            F.max(value).alias("max_value"),
        )
    )
    column_names = F.posexplode(F.lit(list(columns))).alias("column", "column_name")
    non_null_count = null_to_zero("present")
    return (
        df.agg(F.count("*").alias("size"))
        .select("size", column_names)
        .join(stats_df, "column", "left")
        .withColumns(
            {"present": non_null_count, "missing": F.col("size") - non_null_count}
        )
        .select(
            "column_name",
            "present",
            "missing",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def compute_approx_quartiles(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Approximate the quartiles per group and column in one pass, shuffling mergeable sketches instead of values."""
    aggregations = {
        name: {
            "present": F.count(name),
            "quartiles": F.percentile_approx(
                name, list(QUARTILES.values()), SKETCH_ACCURACY
            ),
        }
        for name in columns
    }
    return (
        _nullify_non_finite(df.dropna(subset=[group_col]), columns)
        .groupBy(group_col)
        .agg(stack_variants("column_name", aggregations))
        .filter(F.col("present") > 0)
        .withColumns({name: F.col("quartiles")[i] for i, name in enumerate(QUARTILES)})
        .drop("quartiles")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for every numeric field of the raw delay reports."""
    return describe_columns(read_table(spark, data_dir, "flights"), NUMERIC_FIELDS)


def column_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of every measure per carrier."""
    return compute_approx_quartiles(
        read_table(spark, data_dir, "flights"), "carrier", MEASURES
    )
