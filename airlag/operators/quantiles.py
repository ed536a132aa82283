"""Exact quantiles that, unlike Spark's `percentile`, don't load all of a group's values into one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlag.operators.running import with_running_totals

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
# An approximate quantile has a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct non-null value of `value_col`.

    `rows` counts the value's occurrences, `rows_before` those of smaller values, and `rows_total` all of them.
    """
    counts_df = (
        df.dropna(subset=[value_col])
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("rows"))
    )
    return with_running_totals(counts_df, group_cols, [value_col], ["rows"])


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate over `value_ranks` for the value at a zero-based integer `position`."""
    start = F.col("rows_before")
    return F.max(
        F.when(
            (start <= position) & (position < start + F.col("rows")), F.col(value_col)
        )
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate over `value_ranks` for a quantile, using linear interpolation."""
    position = fraction * (F.col("rows_total") - 1)
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quartiles(value_col: str) -> list[Column]:
    """Return the `q25`, `median` and `q75` aggregates over `value_ranks`."""
    return [
        quantile(value_col, fraction).alias(name)
        for name, fraction in QUARTILES.items()
    ]


def _medians_from_ranks(df: DataFrame, columns: dict[str, Column]) -> dict[str, float]:
    names = list(columns)
    values_df = df.select(
        F.posexplode(F.array(*columns.values())).alias("column", "value")
    )
    medians_df = (
        value_ranks(values_df, ["column"], "value")
        .groupBy("column")
        .agg(quantile("value", 0.5))
    )
    return {names[index]: median for index, median in medians_df.collect()}


def column_medians(
    df: DataFrame, columns: Sequence[str], bracket: Sequence[float] = (0.495, 0.505)
) -> dict[str, float | None]:
    """Return the exact median of each column, or None if it has no non-null values.

    Approximate quantiles first bracket each median. Values outside the bracket only need to be counted,
    so they are collapsed to plus or minus infinity to reduce the shuffle. If a median falls outside its
    bracket, it is recomputed by ranking all values.
    """
    values = {name: F.col(name).cast("double") for name in columns}
    bounds_df = df.agg(
        *(
            F.percentile_approx(value, list(bracket), SKETCH_ACCURACY)
            for value in values.values()
        )
    )
    bracketed_cols = {
        name: F.when(value < bounds[0], -math.inf)
        .when(value > bounds[1], math.inf)
        .otherwise(value)
        for (name, value), bounds in zip(values.items(), bounds_df.first())
        if bounds is not None
    }
    medians = _medians_from_ranks(df, bracketed_cols) if bracketed_cols else {}
    if fallback_cols := {
        name: values[name]
        for name, median in medians.items()
        if not math.isfinite(median)
    }:
        medians |= _medians_from_ranks(df, fallback_cols)
    return dict.fromkeys(columns) | medians
