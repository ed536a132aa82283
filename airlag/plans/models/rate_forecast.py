"""Train a delay rate regression model and forecast a full year for every active route."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import clamp
from airlag.functions.calendar import explode_months, season_flags
from airlag.functions.risk import LEVELS, RISK_CATEGORY_CUTS, band, rate_risk_score
from airlag.plans.evaluation.errors import regression_errors
from airlag.plans.features.rate_features import (
    RATE_FEATURES,
    RATE_LAGS,
    RATE_SERIES_FEATURES,
    RATE_SERIES_LOOKBACK_MONTHS,
    YearSplit,
    build_rate_training_set,
)
from airlag.plans.features.series import build_future_month_features
from airlag.plans.medallion.silver import materialize_monthly_rates, read_silver
from airlag.plans.models.learners import (
    Predictor,
    TreeSettings,
    fit,
    prepare_training_data,
)
from airlag.plans.models.runs import (
    SavedRun,
    load_or_train,
    generate_run_id,
    save_run,
    get_session_runs_dir,
)
from airlag.plans.reports.forecasts import forecast_table
from airlag.schema import FORECAST_YEAR, ORIGIN_MONTH, ROUTE, ROUTE_MONTH, YEAR_MONTH
from airlag.sources.datasets import table_path
from airlag.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

RATE_TREE_SETTINGS = TreeSettings(
    trees=200, depth=6, learning_rate=0.1, subsample=0.8, feature_share=0.8
)
_BACKEND = "boosted_regression"


def with_predicted_rate(features_df: DataFrame, predictor: Predictor) -> DataFrame:
    scored_df = predictor.score(features_df, "predicted_delay_rate")
    return scored_df.withColumn(
        "predicted_delay_rate", clamp(F.col("predicted_delay_rate"), 0.0, 1.0)
    )


def train_rate_model(
    history_df: DataFrame,
    runs_dir: str,
    settings: TreeSettings = RATE_TREE_SETTINGS,
    year_split: YearSplit = YearSplit(),
) -> SavedRun:
    """Fit the rate model on the training years, evaluate it on the test years, and save the run."""
    examples_df = build_rate_training_set(history_df, year_split).withColumns(
        {"label": F.col("delay_rate"), "weight": F.lit(1.0)}
    )
    training_data = prepare_training_data(materialize(examples_df), RATE_FEATURES)
    predictor = fit(training_data, _BACKEND, settings)

    test_df = training_data.rows.filter(F.col("split") == "test").withColumnRenamed(
        "label", "delay_rate"
    )
    test_metrics = (
        with_predicted_rate(test_df, predictor)
        .agg(F.count("*").alias("rows"), *regression_errors())
        .first()
    )
    log.info("rate model on the test years: %s", test_metrics.asDict())
    metadata = {
        "settings": asdict(settings),
        "years": asdict(year_split),
        "test": test_metrics.asDict(),
    }
    return save_run(
        history_df.sparkSession,
        runs_dir,
        generate_run_id(_BACKEND),
        predictor,
        metadata,
    )


def compute_year_start_features(history_df: DataFrame, year: int) -> DataFrame:
    """Compute each route's typical flight volume and lag features using only records from before `year`."""
    january_df = build_future_month_features(
        history_df.filter(F.col("year") < year),
        year,
        1,
        RATE_SERIES_FEATURES,
        RATE_SERIES_LOOKBACK_MONTHS,
    )
    # Materialize to truncate the lineage; otherwise a multi-year union would hold every year's sorts in each task.
    return materialize(
        january_df.select(*ROUTE_MONTH, "arr_flights", *RATE_LAGS).fillna(
            0.0, RATE_LAGS
        )
    )


def build_forecast_inputs(
    history_df: DataFrame, year: int, routes_df: DataFrame | None = None
) -> DataFrame:
    """Build twelve monthly feature rows per route using only records from before `year`.

    Lag features keep their January values, while calendar features vary by month. If `routes_df` is given,
    only those routes are returned, but all routes still contribute to the carrier and airport lags.
    """
    january_df = compute_year_start_features(history_df, year)
    if routes_df is not None:
        january_df = january_df.join(
            routes_df.select(*ROUTE).distinct(), ROUTE, "left_semi"
        )
    return january_df.withColumn("month", explode_months()).withColumns(
        season_flags(F.col("month"))
    )


def forecast_rates(history_df: DataFrame, run: SavedRun, year: int) -> DataFrame:
    """Return the features and `predicted_delay_rate` for each active route and month of `year`.

    A route is active if it has records in the model's last test year.
    """
    active_routes_df = history_df.filter(
        F.col("year") == run.details["years"]["last_year"]
    )
    return with_predicted_rate(
        build_forecast_inputs(history_df, year, active_routes_df), run.predictor
    )


def forecast_key() -> list:
    return ["carrier", F.col("airport").alias("origin_airport"), *YEAR_MONTH]


def with_risk(forecasts_df: DataFrame, run: SavedRun) -> DataFrame:
    """Add the risk score and category, plus the model's test R-squared (`confidence`) and mean absolute error."""
    risk_score = rate_risk_score(F.col("predicted_delay_rate"))
    test_metrics = run.details["test"]
    return forecasts_df.withColumns(
        {
            "risk_score": risk_score,
            "risk_category": band(risk_score, RISK_CATEGORY_CUTS[:2], LEVELS[:3]),
            "confidence": F.lit(test_metrics["r2"]).cast("double"),
            "test_mae": F.lit(test_metrics["mae"]).cast("double"),
        }
    )


def upsert_forecasts(forecasts_df: DataFrame, target_path: str) -> DataFrame:
    """Upsert forecasts by route and month, and return the updated table."""
    table = forecast_table(forecasts_df.sparkSession, target_path)
    table.upsert(forecasts_df, ORIGIN_MONTH)
    return table.read()


def _get_runs_dir(spark: SparkSession, data_dir: str) -> str:
    return get_session_runs_dir(spark, "rate", table_path(data_dir, "flights"))


def get_history_and_rate_run(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SavedRun]:
    """Return the rate history for `data_dir` and this Spark application's saved run, training one if none exists."""
    history_df = materialize_monthly_rates(read_silver(spark, data_dir))
    runs_dir = _get_runs_dir(spark, data_dir)
    return history_df, load_or_train(
        spark, runs_dir, lambda: train_rate_model(history_df, runs_dir)
    )


def delay_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a rate model, then write its forecasts for each month of the forecast year."""
    history_df = materialize_monthly_rates(read_silver(spark, data_dir))
    run = train_rate_model(history_df, _get_runs_dir(spark, data_dir))
    forecasts_df = with_risk(
        forecast_rates(history_df, run, FORECAST_YEAR), run
    ).select(
        *forecast_key(),
        "predicted_delay_rate",
        "risk_score",
        "risk_category",
        "arr_flights",
        "confidence",
        "test_mae"
    )
    return upsert_forecasts(forecasts_df, new_scratch_path(spark, "forecasts"))
