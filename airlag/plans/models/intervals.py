"""Prediction intervals for the rate forecasts, calibrated on a backtest of the held-out years.

As in production, the backtest forecasts each test year once, using only data available before
January. Its errors therefore reflect forecast horizons of up to twelve months.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import clamp
from airlag.functions.calendar import MONTHS, season_flags
from airlag.operators.quantiles import value_at, value_ranks
from airlag.plans.features.rate_features import YearSplit
from airlag.plans.models.rate_forecast import (
    forecast_key,
    forecast_rates,
    get_history_and_rate_run,
    compute_year_start_features,
    with_predicted_rate,
)
from airlag.plans.models.runs import SavedRun
from airlag.schema import FORECAST_YEAR, ROUTE, ROUTE_MONTH
from airlag.sources.workspace import materialize

CONFIDENCE_LEVEL = 0.9
MIN_CLASS_ERRORS = 200
_ALL_ROUTES = -1


def _volume_class() -> Column:
    """Bucket monthly arrivals by powers of four. Low-volume routes are noisier, so each class gets its own margin."""
    return F.floor(F.log2("arr_flights") / 2).cast("int")


def backtest(history: DataFrame, run: SavedRun) -> DataFrame:
    """Return year-ahead forecasts and the actual `delay_rate` per test month, for routes seen before that year.

    The join uses one row of lag features per route and year, and only months with a report are scored.
    """
    split = YearSplit(**run.details["years"])
    test_years = range(split.last_train_year + 1, split.last_year + 1)
    lags_df = reduce(
        DataFrame.union,
        (compute_year_start_features(history, year) for year in test_years),
    ).drop("month")
    actuals = history.filter(
        F.col("year").isin(*test_years) & F.col("month").isin(*MONTHS)
    )
    features_df = actuals.select(*ROUTE_MONTH, "delay_rate").join(
        lags_df, [*ROUTE, "year"]
    )
    return with_predicted_rate(
        features_df.withColumns(season_flags(F.col("month"))), run.predictor
    )


def compute_conformal_margins(
    backtest_df: DataFrame, level: float, min_class_errors: int
) -> dict[int, float]:
    """Return the absolute error margin with coverage `level` for each volume class (at most 32).

    Uses split conformal prediction: the margin is the ceil((n + 1) * level)-th smallest of n errors.
    Classes with too few errors are omitted.
    """
    error = F.abs(F.col("predicted_delay_rate") - F.col("delay_rate"))
    # Materialize first so that tasks don't hold the backtest join in memory while counting errors.
    errors = materialize(
        backtest_df.select("arr_flights", error.alias("error"))
    ).select(
        F.explode(F.array(_volume_class(), F.lit(_ALL_ROUTES))).alias("volume_class"),
        "error",
    )
    ranks = value_ranks(errors, ["volume_class"], "error")
    eligible_ranks = ranks.filter(
        (F.col("rows_total") >= min_class_errors)
        | (F.col("volume_class") == _ALL_ROUTES)
    )
    margin = value_at("error", F.ceil((F.col("rows_total") + 1) * level) - 1)
    return dict(
        eligible_ranks.groupBy("volume_class")
        .agg(margin.alias("margin"))
        .dropna()
        .collect()
    )


def with_intervals(
    forecasts: DataFrame,
    backtest_df: DataFrame,
    level: float = CONFIDENCE_LEVEL,
    min_class_errors: int = MIN_CLASS_ERRORS,
) -> DataFrame:
    """Add `prediction_lower` and `prediction_upper`, falling back to [0, 1] if the backtest has too few rows.

    A volume class with fewer than `min_class_errors` backtest errors uses the margin across all routes.
    """
    if not 0 < level < 1:
        raise ValueError(f"the confidence level must lie between 0 and 1, not {level}")
    margins = compute_conformal_margins(backtest_df, level, min_class_errors)
    fallback = F.lit(margins.pop(_ALL_ROUTES, math.inf))
    margin = F.coalesce(
        *(
            F.when(_volume_class() == class_id, value)
            for class_id, value in margins.items()
        ),
        fallback,
    )
    rate = F.col("predicted_delay_rate")
    return forecasts.withColumns(
        {
            "prediction_lower": clamp(rate - margin, 0.0, 1.0),
            "prediction_upper": clamp(rate + margin, 0.0, 1.0),
        }
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast with its 90% prediction interval."""
    history, run = get_history_and_rate_run(spark, data_dir)
    return with_intervals(
        forecast_rates(history, run, FORECAST_YEAR), backtest(history, run)
    ).select(
        *forecast_key(),
        "predicted_delay_rate",
        "prediction_lower",
        "prediction_upper",
        F.lit(CONFIDENCE_LEVEL).alias("confidence_level"),
    )
