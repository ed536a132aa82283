"""Score every known route for a whole year with the production classifier, for the dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.calendar import explode_months
from airlag.functions.risk import risk_category
from airlag.plans.models.classifier import get_split_metric
from airlag.plans.models.rate_forecast import forecast_key, upsert_forecasts
from airlag.plans.models.runs import SavedRun, load_run
from airlag.plans.serving.feature_lookup import (
    filter_candidate_documents,
    resolve_features,
)
from airlag.plans.serving.predict import prepare_store_and_run
from airlag.schema import (
    FORECAST_VALUES,
    FORECAST_YEAR,
    MODEL_FEATURES,
    ORIGIN_MONTH,
    ROUTE,
    TOP_FEATURES,
    require_columns,
)
from airlag.sources.datasets import read_path
from airlag.sources.workspace import new_scratch_path


def year_risks(store: DataFrame, run: SavedRun, year: int) -> DataFrame:
    """Predict each route's high-delay probability for every month of `year`, in the forecast table's schema.

    The classifier has no prediction interval, so both bounds equal the probability. The top features come
    from the model's global feature importances, and `confidence` is its test ROC-AUC.
    """
    require_columns(
        MODEL_FEATURES,
        run.details["features"],
        f"for run {run.run_id}, the feature store",
    )
    route_months_df = (
        store.select(*ROUTE)
        .distinct()
        .withColumn("year", F.lit(year))
        .withColumn("month", explode_months())
    )
    probability = F.col("probability")
    forecast_cols = {
        **dict.fromkeys(
            [
                "predicted_delay_rate",
                "prediction_lower",
                "prediction_upper",
                "risk_score",
            ],
            probability,
        ),
        "risk_category": risk_category(probability),
        "model_version": F.lit(run.details["settings"]["feature_version"]),
        "model_type": F.lit("classifier"),
        "confidence": F.lit(get_split_metric(run, "test", "roc_auc") or 0.0),
        **dict.fromkeys(["prediction_date", "created_at"], F.current_timestamp()),
    }
    for name, (feature, importance) in zip(TOP_FEATURES, run.ranked_features()):
        forecast_cols |= {name: F.lit(feature), f"{name}_importance": F.lit(importance)}
    scored_df = run.predictor.score(
        resolve_features(
            route_months_df, filter_candidate_documents(store, route_months_df)
        )
    )
    return scored_df.withColumns(forecast_cols).select(
        *forecast_key(), *FORECAST_VALUES
    )


def score_year(
    spark: SparkSession, run: str, store: str, target: str, year: int
) -> DataFrame:
    """Score all routes in the feature store for a year with a saved production run, and upsert the forecasts."""
    saved_run = load_run(spark, run)
    return upsert_forecasts(
        year_risks(read_path(spark, store), saved_run, year), target
    )


def classifier_year_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every known route for each month of the forecast year and return the stored forecasts."""
    forecasts_df = year_risks(*prepare_store_and_run(spark, data_dir), FORECAST_YEAR)
    return upsert_forecasts(forecasts_df, new_scratch_path(spark, "forecasts")).select(
        *ORIGIN_MONTH,
        "predicted_delay_rate",
        "risk_score",
        "risk_category",
        "arr_flights",
        "model_version",
    )
