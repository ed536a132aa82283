"""Publish the yearly outlook to the reporting table: forecasts, prediction intervals and feature attributions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import null_to_zero
from airlag.plans.features.rate_features import YearSplit
from airlag.plans.medallion.silver import materialize_monthly_rates
from airlag.plans.models.attributions import with_contributions, with_top_features
from airlag.plans.models.intervals import CONFIDENCE_LEVEL, backtest, with_intervals
from airlag.plans.models.learners import TreeSettings
from airlag.plans.models.rate_forecast import (
    RATE_TREE_SETTINGS,
    forecast_key,
    forecast_rates,
    get_history_and_rate_run,
    upsert_forecasts,
    train_rate_model,
    with_risk,
)
from airlag.plans.models.runs import SavedRun
from airlag.schema import FORECAST_VALUES, FORECAST_YEAR
from airlag.sources.datasets import read_path
from airlag.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)


def build_full_forecasts(
    history: DataFrame, run: SavedRun, year: int, level: float = CONFIDENCE_LEVEL
) -> DataFrame:
    """Build a year's forecasts in the forecast table's schema; `confidence` is 0 if it can't be computed."""
    log.info(
        "forecasting with run %s, bounds at level %s; on test: %s",
        run.run_id,
        level,
        run.details["test"],
    )
    intervals = with_intervals(
        with_risk(forecast_rates(history, run, year), run),
        backtest(history, run),
        level,
    )
    metadata_cols = {
        "model_version": F.lit(run.run_id),
        "model_type": F.lit("regressor"),
        "confidence": null_to_zero("confidence"),
        "prediction_date": F.current_timestamp(),
        "created_at": F.current_timestamp(),
    }
    attributions = with_top_features(with_contributions(intervals, run))
    return attributions.withColumns(metadata_cols).select(
        *forecast_key(), *FORECAST_VALUES
    )


def publish_outlook(
    spark: SparkSession,
    source: str,
    runs: str,
    target: str,
    year: int,
    level: float = CONFIDENCE_LEVEL,
    settings: TreeSettings = RATE_TREE_SETTINGS,
    years: YearSplit = YearSplit(),
) -> DataFrame:
    """Train the rate forecaster on a silver table and upsert a year's forecasts with intervals and attributions."""
    history = materialize_monthly_rates(read_path(spark, source))
    run = train_rate_model(history, runs, settings, years)
    return upsert_forecasts(build_full_forecasts(history, run, year, level), target)


def forecast_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete stored forecast table for the forecast year, without its timestamp columns."""
    forecasts = build_full_forecasts(
        *get_history_and_rate_run(spark, data_dir), FORECAST_YEAR
    )
    return upsert_forecasts(forecasts, new_scratch_path(spark, "forecasts")).drop(
        "prediction_date", "created_at"
    )
