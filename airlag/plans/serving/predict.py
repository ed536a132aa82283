"""Score prediction requests with the saved production model and log the results idempotently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.calendar import utc_date
from airlag.functions.risk import risk_category
from airlag.plans.medallion.gold_ml import gold_ml_features
from airlag.plans.models.production import load_or_train_production_run
from airlag.plans.models.runs import SavedRun, load_run
from airlag.plans.serving.feature_lookup import (
    join_to_requests,
    filter_candidate_documents,
    resolve_features,
)
from airlag.plans.serving.feature_store import (
    feature_store_publish,
    prune_to_requested_airports,
)
from airlag.plans.serving.prediction_log import (
    PREDICTION_COLUMNS,
    log_table,
    exclude_deleted,
)
from airlag.plans.serving.requests import is_valid_request, request_errors
from airlag.schema import MODEL_FEATURES, ROUTE_MONTH, require_columns
from airlag.sources.datasets import read_path, read_table
from airlag.sources.tables import VersionedTable, filter_new_rows
from airlag.sources.workspace import new_scratch_path

RESPONSE_COLUMNS = [
    "request_id",
    "status",
    "lookup_method",
    "prediction",
    "risk_category",
    "model_version",
]


@dataclass(frozen=True)
class PredictionService:
    """Serves predictions from a model and a feature store, writing the `log` and `failed` tables under `target`."""

    run: SavedRun
    store: DataFrame
    target: str

    def __post_init__(self) -> None:
        require_columns(
            MODEL_FEATURES,
            self.run.details["features"],
            f"for run {self.run.run_id}, the feature store",
        )

    @property
    def log(self) -> VersionedTable:
        return log_table(self.store.sparkSession, f"{self.target}/log")

    @property
    def failed(self) -> VersionedTable:
        return log_table(self.store.sparkSession, f"{self.target}/failed")

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each request with its `status` and, if it is valid, its prediction and input features."""
        probability = F.col("probability")
        valid_df = requests.filter(is_valid_request())
        documents_df = filter_candidate_documents(
            prune_to_requested_airports(self.store, valid_df), valid_df
        )
        scored_df = self.run.predictor.score(resolve_features(valid_df, documents_df))
        predictions_df = scored_df.select(
            *ROUTE_MONTH,
            "lookup_method",
            F.round(probability, 4).alias("prediction"),
            risk_category(probability).alias("risk_category"),
            F.lit(self.run.details["settings"]["feature_version"]).alias(
                "model_version"
            ),
            F.struct(
                *(F.col(name).cast("double").alias(name) for name in MODEL_FEATURES)
            ).alias("features_used"),
        )
        status = F.when(is_valid_request(), "success").otherwise("error")
        return join_to_requests(requests, predictions_df).withColumn("status", status)

    def serve(self, requests: DataFrame) -> DataFrame:
        """Score the requests, append new ones to the `log` or `failed` table, and return the responses."""
        responses_df = self.answer(requests.withColumn("day", utc_date("requested_at")))
        audit_df = responses_df.withColumns(
            {"logged_at": F.current_timestamp(), "invalid_fields": request_errors()}
        )
        entries_df = audit_df.filter(is_valid_request()).select(
            "request_id",
            *PREDICTION_COLUMNS,
            "features_used",
            "lookup_method",
            "requested_at",
            "day",
        )
        failures_df = audit_df.filter(~is_valid_request()).select(
            "request_id", *ROUTE_MONTH, "invalid_fields", "requested_at", "day"
        )
        for table, df in (
            (self.log, exclude_deleted(entries_df, self.log)),
            (self.failed, failures_df),
        ):
            table.append(
                filter_new_rows(df, table, ["request_id"], rising="requested_at")
            )
        return responses_df.select(*RESPONSE_COLUMNS)


def open_service(
    spark: SparkSession, run: str, store: str, target: str
) -> PredictionService:
    return PredictionService(load_run(spark, run), read_path(spark, store), target)


def predict(
    spark: SparkSession, source: str, run: str, store: str, target: str
) -> DataFrame:
    """Score a table of prediction requests with a saved production run and log the results."""
    return open_service(spark, run, store, target).serve(read_path(spark, source))


def prepare_store_and_run(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SavedRun]:
    """Publish a feature store and load or train the production model, sharing one gold feature table."""
    gold_df = gold_ml_features(spark, data_dir)
    return feature_store_publish(
        spark, data_dir, gold_df
    ), load_or_train_production_run(spark, data_dir, gold_df)


def build_service(spark: SparkSession, data_dir: str) -> PredictionService:
    """Build a service with the production model for `data_dir`, a newly published store and an empty log."""
    store, run = prepare_store_and_run(spark, data_dir)
    return PredictionService(run, store, new_scratch_path(spark, "predictions"))


def bulk_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to every prediction request."""
    return build_service(spark, data_dir).serve(
        read_table(spark, data_dir, "prediction_requests")
    )
