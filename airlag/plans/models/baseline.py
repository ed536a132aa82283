"""Baseline forecast that needs no training, used to benchmark the trained models."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.arithmetic import clamp, row_mean
from airlag.functions.calendar import MONTHS
from airlag.operators.lookup import join_lookup
from airlag.plans.evaluation.errors import regression_errors
from airlag.plans.features.series import with_lag_features
from airlag.plans.medallion.silver import materialize_monthly_rates, read_silver
from airlag.schema import FORECAST_YEAR, ROUTE, YEAR_MONTH
from airlag.sources.workspace import materialize

# The weights of the route's last rate, the carrier's recent mean and the airport's long-run mean.
ROUTE_WEIGHT = 0.6
CARRIER_WEIGHT = 0.3
AIRPORT_WEIGHT = 0.1
_CARRIER_RATES = ["carrier_last", "carrier_second_last", "carrier_third_last"]


def baseline_rate(
    last_route_rate: Column, carrier_mean: Column, airport_mean: Column
) -> Column:
    weighted_rate = (
        ROUTE_WEIGHT * last_route_rate
        + CARRIER_WEIGHT * carrier_mean
        + AIRPORT_WEIGHT * airport_mean
    )
    return clamp(weighted_rate, 0.0, 1.0)


def _join_carrier_stats(routes: DataFrame, carrier_stats: DataFrame) -> DataFrame:
    """Join on the skewed carrier key: one carrier may dominate the routes, while an airport has one per carrier."""
    return join_lookup(routes, carrier_stats, ["carrier"], spread_by="airport")


def _build_december_state(history: DataFrame, year: int) -> DataFrame:
    """Return each route reported in December with its `rate` and carrier and airport stats from prior months."""
    is_december = (F.col("year") == year) & (F.col("month") == 12)
    mean_rate = F.avg("delay_rate").alias("rate")
    carriers, airports = (
        history.filter(~is_december).groupBy(key, *YEAR_MONTH).agg(mean_rate)
        for key in ROUTE
    )

    recency_rank = F.row_number().over(
        Window.partitionBy("carrier").orderBy(F.desc("year"), F.desc("month"))
    )
    carrier_lags = (
        F.max(F.when(F.col("age") == lag, F.col("rate"))).alias(_CARRIER_RATES[lag])
        for lag in (1, 2)
    )
    airport_aggs = [
        F.sum("rate").alias("airport_sum"),
        F.count("*").alias("airport_months"),
    ]
    routes = (
        history.filter(is_december)
        .select(*ROUTE, F.col("delay_rate").alias("rate"))
        .join(airports.groupBy("airport").agg(*airport_aggs), "airport", "left")
        .fillna(0, ["airport_sum", "airport_months"])
    )
    return _join_carrier_stats(
        routes,
        carriers.withColumn("age", recency_rank).groupBy("carrier").agg(*carrier_lags),
    )


def _forecast_next_month(state: DataFrame) -> DataFrame:
    """Update the carrier and airport stats with the current route rates, and forecast the next month."""
    means = {
        key: state.groupBy(key).agg(F.avg("rate").alias(f"{key}_last")) for key in ROUTE
    }
    updated_state = _join_carrier_stats(
        state.join(means["airport"], "airport"), means["carrier"]
    ).withColumns(
        {
            "airport_sum": F.col("airport_sum") + F.col("airport_last"),
            "airport_months": F.col("airport_months") + 1,
        }
    )
    carrier_mean = row_mean([F.col(name) for name in _CARRIER_RATES])
    forecast = baseline_rate(
        F.col("rate"), carrier_mean, F.col("airport_sum") / F.col("airport_months")
    )
    shifted_lags = (
        F.col(newer).alias(older)
        for newer, older in zip(_CARRIER_RATES, _CARRIER_RATES[1:])
    )
    return updated_state.select(
        *ROUTE, forecast.alias("rate"), "airport_sum", "airport_months", *shifted_lags
    )


def forecast_recursively(silver_df: DataFrame, year: int) -> DataFrame:
    """Forecast `year` month by month for the routes reported in the previous December.

    Each month's forecasts are used as observations for the next. The state holds only one row per route
    and is checkpointed every month so that the query plan doesn't grow.
    """
    history = materialize_monthly_rates(silver_df.filter(F.col("year") < year))
    state = materialize(_build_december_state(history, year - 1))
    forecasts = []
    for month in MONTHS:
        state = materialize(_forecast_next_month(state))
        period_cols = [F.lit(year).alias("year"), F.lit(month).alias("month")]
        forecasts.append(
            state.select(*ROUTE, *period_cols, F.col("rate").alias("forecast_rate"))
        )
    return reduce(DataFrame.unionByName, forecasts)


def compute_yearly_errors(silver_df: DataFrame) -> DataFrame:
    """Compute the baseline's one-month-ahead errors by year, over route-months with prior history."""
    forecast = baseline_rate(
        F.col("pair_lag1"), F.col("carrier_lag3_mean"), F.col("airport_expanding_mean")
    )
    return (
        with_lag_features(silver_df)
        .filter(F.col("pair_lag1").isNotNull())
        .withColumn("predicted_delay_rate", forecast)
        .groupBy("year")
        .agg(F.count("*").alias("forecasts"), *regression_errors())
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline's yearly backtest errors, the benchmark for trained forecasters."""
    return compute_yearly_errors(
        materialize_monthly_rates(read_silver(spark, data_dir))
    )


def baseline_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline forecast for all twelve months of the forecast year."""
    return forecast_recursively(read_silver(spark, data_dir), FORECAST_YEAR)
