"""Exploratory lag features, with carrier and airport lags computed over rows rather than monthly means.

Rows are ordered by route, then month, so a carrier's series is the concatenation of its routes. A
window partitioned by carrier would put a large carrier in a single task. To avoid that skew, each route
is aggregated and joined to the statistics of the preceding routes, so windows span only one route.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.arithmetic import row_mean
from airlag.functions.coercion import null_to_zero
from airlag.operators.projection import stack_variants
from airlag.operators.running import with_running_totals
from airlag.plans.features.series import (
    STANDARD_LAGS,
    lag,
    build_window_columns,
    route_window,
)
from airlag.plans.medallion.silver import read_silver
from airlag.schema import LAG_FEATURES, ROUTE, ROUTE_MONTH
from airlag.sources.workspace import materialize

LAG_DEPTH = 3


def _compute_route_lags(silver: DataFrame) -> DataFrame:
    """Compute each row's `pair_` features, plus the count, sum and latest rates of its route's preceding rows."""
    window = route_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return silver.select(*ROUTE_MONTH, "delay_rate").withColumns(
        {
            **build_window_columns(STANDARD_LAGS, window, "pair_"),
            "own_rows": F.row_number().over(window) - 1,
            "own_sum": null_to_zero(F.sum("delay_rate").over(preceding_window)),
            "own_recent": F.array(
                *(lag(offset)(window) for offset in range(1, LAG_DEPTH + 1))
            ),
            "is_last": F.lead("month").over(window).isNull(),
        }
    )


def _compute_preceding_route_stats(route_lags: DataFrame) -> DataFrame:
    """Return the count, sum and latest rates of the rows preceding each route, as `from_carrier` and `from_airport`."""
    summaries = route_lags.filter("is_last").select(
        *ROUTE,
        stack_variants("level", {level: {"code": F.col(level)} for level in ROUTE}),
        F.lit(1).alias("routes"),
        (F.col("own_rows") + 1).alias("rows"),
        (F.col("own_sum") + F.col("delay_rate")).alias("sum"),
        F.array_compact(F.array_prepend("own_recent", F.col("delay_rate"))).alias(
            "recent"
        ),
    )
    running_totals = with_running_totals(
        summaries, ["level", "code"], ROUTE, ["routes", "rows", "sum"]
    )

    # Every route has at least one row, so its latest rates affect at most the next LAG_DEPTH routes.
    distance = F.col("distance")
    preceding_rates = F.sort_array(
        F.collect_list(F.when(distance > 0, F.struct(distance, "recent")))
    )
    preceding_stats = (
        running_totals.withColumn(
            "distance", F.explode(F.sequence(F.lit(0), F.lit(LAG_DEPTH)))
        )
        .groupBy("level", "code", F.col("routes_before") + distance)
        .agg(
            F.max(
                F.when(distance == 0, F.struct(*ROUTE, "rows_before", "sum_before"))
            ).alias("route"),
            F.flatten(preceding_rates["recent"]).alias("recent"),
        )
        .filter(F.col("route").isNotNull())
        .select("level", "route.*", "recent")
    )
    stats_struct = F.struct("rows_before", "sum_before", "recent")
    return preceding_stats.groupBy(*ROUTE).agg(
        *(
            F.max(F.when(F.col("level") == level, stats_struct)).alias(f"from_{level}")
            for level in ROUTE
        )
    )


def _cross_route_lag_columns(level: str) -> dict[str, Column]:
    preceding_stats = F.col(f"from_{level}")
    row_index = F.col("own_rows")
    lags = [
        F.coalesce(
            F.col("own_recent")[i], F.get(preceding_stats["recent"], i - row_index)
        )
        for i in range(LAG_DEPTH)
    ]
    mean = F.try_divide(
        preceding_stats["sum_before"] + F.col("own_sum"),
        preceding_stats["rows_before"] + row_index,
    )
    return {
        f"{level}_lag1": lags[0],
        f"{level}_lag3_mean": row_mean(lags),
        f"{level}_expanding_mean": mean,
    }


def compute_row_lag_features(silver: DataFrame) -> DataFrame:
    """Compute the nine lag features over rows in route order. They are null for the first row of a group."""
    route_lags = materialize(_compute_route_lags(silver))
    return (
        route_lags.join(_compute_preceding_route_stats(route_lags), ROUTE, "left")
        .withColumns(
            {
                **_cross_route_lag_columns("airport"),
                **_cross_route_lag_columns("carrier"),
            }
        )
        .select(*ROUTE_MONTH, "delay_rate", *LAG_FEATURES)
    )


def notebook_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the lag features from early experiments for comparison. They can leak data from future months."""
    return compute_row_lag_features(read_silver(spark, data_dir))
