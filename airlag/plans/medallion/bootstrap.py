"""Build the whole platform from raw files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.plans.ingest.airports import load_airports
from airlag.plans.ingest.history import load_history
from airlag.plans.ingest.landing import landing_table
from airlag.plans.medallion.refresh import (
    coverage_aggs,
    refresh_layers,
    union_profiles,
    normalize_column_names,
)
from airlag.plans.serving.feature_store import publish_features
from airlag.sources.datasets import read_path


class StageFailedError(RuntimeError):
    """Raised when a build stage fails. Later stages are not run."""


@contextmanager
def _stage(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise StageFailedError(f"stage '{name}' failed: {error}") from error


def build_platform(
    spark: SparkSession,
    history: str,
    airports: str,
    target: str,
    line_breaks: bool = True,
) -> DataFrame:
    """Load the history and airport CSV files, refresh all layers and publish the feature store.

    Returns one profile row for each of the seven tables under `target`. Every stage is idempotent, so
    an interrupted build can be completed by rerunning it.
    """
    with _stage("load history"):
        load_history(spark, history, f"{target}/landing", line_breaks=line_breaks)
    with _stage("load airports"):
        load_airports(spark, airports, f"{target}/airports", line_breaks)
    with _stage("refresh layers"):
        layers = refresh_layers(spark, f"{target}/landing", target).layers
    with _stage("publish features"):
        feature_store = publish_features(
            spark, f"{target}/gold_ml", f"{target}/feature_store"
        )

    tables = {
        "landing": landing_table(spark, f"{target}/landing").read(),
        **layers,
        "feature_store": feature_store,
    }
    profiles = {
        name: normalize_column_names(df).agg(*coverage_aggs())
        for name, df in tables.items()
    }
    profiles["airports"] = read_path(spark, f"{target}/airports").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("airport_code").alias("airports"),
    )
    named_profiles = [
        profile.withColumn("table_name", F.lit(name))
        for name, profile in profiles.items()
    ]
    return union_profiles(named_profiles).select(
        "table_name", "row_count", "carriers", "airports", "min_year", "max_year"
    )
