"""Lag features built from three monthly delay-rate time series.

`pair` is a route's own delay rate. `carrier` and `airport` are the unweighted means over their routes.
Each series has one row per month, so window partitions stay small regardless of carrier size. Lags
count observed months: missing months are skipped, not filled.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airlag.functions.calendar import period, month_index
from airlag.operators.lookup import join_lookup
from airlag.operators.ranking import top_per_group
from airlag.schema import ROUTE, ROUTE_MONTH, YEAR_MONTH
from airlag.sources.workspace import materialize

SeriesFeature = Callable[[WindowSpec], Column]
# Size partitions by row count, since rows are narrow during the shuffle but wide in the sorts that follow.
ROWS_PER_TASK = 400_000


def lag(months: int) -> SeriesFeature:
    """Build a feature for the delay rate lagged by `months` observed months."""
    return lambda window: F.lag("delay_rate", months).over(window)


def prior_mean(months: int | None = None) -> SeriesFeature:
    """Build a feature for the mean rate over up to `months` preceding months, or all of them if None."""
    start = Window.unboundedPreceding if months is None else -months
    return lambda window: F.avg("delay_rate").over(window.rowsBetween(start, -1))


def rolling_mean(months: int | None = None) -> SeriesFeature:
    """Like `prior_mean`, but the window ends at the current month and therefore leaks the target."""
    start = Window.unboundedPreceding if months is None else 1 - months
    return lambda window: F.avg("delay_rate").over(window.rowsBetween(start, 0))


STANDARD_LAGS = {
    "lag1": lag(1),
    "lag3_mean": prior_mean(3),
    "expanding_mean": prior_mean(),
}


def chronological_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*YEAR_MONTH)


def route_window() -> WindowSpec:
    # Airport has much higher cardinality than carrier, so putting it first makes the sort cheaper.
    return chronological_window("airport", "carrier")


def build_window_columns(
    features: dict[str, SeriesFeature], window: WindowSpec, prefix: str = ""
) -> dict[str, Column]:
    return {prefix + name: feature(window) for name, feature in features.items()}


def _with_airport_lags(
    rows: DataFrame, features: dict[str, SeriesFeature]
) -> DataFrame:
    """Compute airport lags on the first row of each airport-month, then propagate them to its other rows."""
    month_window = Window.partitionBy("airport", *YEAR_MONTH)
    airport_columns = {
        "_own_rate": F.col("delay_rate"),
        "_turn": F.row_number().over(month_window.orderBy("carrier")),
        "delay_rate": F.avg("delay_rate").over(month_window),
    }
    lags = build_window_columns(
        features, chronological_window("airport", "_turn"), "airport_"
    )
    return (
        rows.withColumns(airport_columns)
        .withColumns(lags)
        .withColumns(
            {
                name: F.max(F.when(F.col("_turn") == 1, F.col(name))).over(month_window)
                for name in lags
            }
        )
        .withColumn("delay_rate", F.col("_own_rate"))
        .drop("_own_rate", "_turn")
    )


def _repartition_by_airport(rows: DataFrame) -> DataFrame:
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    is_large = num_partitions > rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, "airport")
        if is_large
        else rows.repartition("airport")
    )


def _compute_monthly_mean_lags(
    route_months: DataFrame, kind: str, features: dict[str, SeriesFeature]
) -> DataFrame:
    """Compute features over the monthly mean delay rate per carrier or airport, depending on `kind`."""
    means = route_months.groupBy(kind, *YEAR_MONTH).agg(
        F.avg("delay_rate").alias("delay_rate")
    )
    return means.withColumns(
        build_window_columns(features, chronological_window(kind), f"{kind}_")
    ).drop("delay_rate")


def with_lag_features(
    route_months: DataFrame, features: dict[str, SeriesFeature] = STANDARD_LAGS
) -> DataFrame:
    """Add `pair_<name>`, `airport_<name>` and `carrier_<name>` for each feature; null if there is no history.

    The input should be materialized. It is shuffled once, by airport; each airport has at most one row
    per carrier and month. The carrier series uses a broadcast join if small, and a salted join otherwise.
    """
    carrier_lags = _compute_monthly_mean_lags(route_months, "carrier", features)
    rows = _repartition_by_airport(route_months).withColumns(
        build_window_columns(features, route_window(), "pair_")
    )
    return join_lookup(
        _with_airport_lags(rows, features),
        carrier_lags,
        ["carrier", *YEAR_MONTH],
        spread_by="airport",
    )


def mean_flight_volume() -> Column:
    """Return an aggregate for the truncated mean of `arr_flights`, used as a future month's expected volume."""
    return F.expr("sum(arr_flights) div count(*)")


def build_future_month_features(
    history: DataFrame,
    year: int,
    month: int,
    features: dict[str, SeriesFeature] = STANDARD_LAGS,
    reach: int | None = None,
) -> DataFrame:
    """Return one row per route in `history` for the forecast month, with its mean volume and lag features.

    The month is appended to each series with a null rate, so its features use the same windows as
    training. Only that month of the three series is joined. Records from that month onward are
    excluded from the lags.

    If no feature's lookback exceeds `reach` observed months, each route's latest `reach` records give
    the same result: they include all records from the last `reach` months of every airport and carrier.
    """
    routes = history.groupBy(*ROUTE).agg(mean_flight_volume().alias("arr_flights"))
    forecast_rows = routes.withColumns({"year": F.lit(year), "month": F.lit(month)})
    prior_rows = history.filter(period() < month_index(year, month)).select(
        *ROUTE_MONTH, "delay_rate"
    )
    if reach is not None:
        prior_rows = top_per_group(
            prior_rows, ["airport", "carrier"], [period().desc()], reach
        ).drop("place")
    combined = materialize(
        prior_rows.unionByName(forecast_rows, allowMissingColumns=True)
    )
    by_airport = _repartition_by_airport(combined)
    is_forecast_month = (F.col("year") == year) & (F.col("month") == month)
    rows = by_airport.withColumns(
        build_window_columns(features, route_window(), "pair_")
    ).filter(is_forecast_month)
    for kind, salt_key, route_months in (
        ("airport", "carrier", by_airport),
        ("carrier", "airport", combined),
    ):
        lags = _compute_monthly_mean_lags(route_months, kind, features).filter(
            is_forecast_month
        )
        rows = join_lookup(rows, lags, [kind, *YEAR_MONTH], spread_by=salt_key)
    return rows
