"""Score prediction requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlag.plans.serving.predict import PredictionService, open_service, build_service
from airlag.schema import MODEL_FEATURES, ROUTE_MONTH
from airlag.sources.datasets import stream_path, stream_table
from airlag.streaming.runner import start_stream


def start_serving(
    requests: DataFrame, service: PredictionService, interval: float | None = None
) -> StreamingQuery:
    return start_stream(
        requests, lambda batch, _: service.serve(batch), service.target, interval
    )


def serve_requests(
    spark: SparkSession,
    source: str,
    run: str,
    store: str,
    target: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Score and log a stream of requests, using the model and feature store snapshot loaded at startup."""
    return start_serving(
        stream_path(spark, source), open_service(spark, run, store, target), interval
    )


def stream_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all available requests and return the prediction log, with features as a name-to-value map."""
    service = build_service(spark, data_dir)
    start_serving(
        stream_table(spark, data_dir, "prediction_requests"), service
    ).awaitTermination()
    feature_map = F.map_from_arrays(
        F.lit(MODEL_FEATURES), F.array("features_used.*")
    ).alias("features_used")
    predictions = service.log.read()
    return predictions.select(
        "request_id",
        *ROUTE_MONTH,
        "lookup_method",
        "prediction",
        "risk_category",
        feature_map
    )
