"""The feature store: one document of model features per route and month, published from the gold layer."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.calendar import period
from airlag.operators.lookup import join_lookup
from airlag.operators.ranking import top_per_group
from airlag.plans.medallion.gold_ml import read_gold_features
from airlag.schema import (
    LAG_FEATURES,
    MODEL_FEATURES,
    ORIGIN_MONTH,
    ROUTE_MONTH,
    YEAR_MONTH,
    require_columns,
)
from airlag.sources.datasets import read_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import materialize, new_scratch_path

STORED_FEATURES = [*MODEL_FEATURES, "delay_rate", "is_delayed"]
# Maximum number of airports in the IN filter pushed down to the store's files.
MAX_INDEXED_AIRPORTS = 1000
# Absolute tolerance for comparing rates.
RATE_TOLERANCE = 1e-6
# Maximum number of documents returned per history request.
HISTORY_LIMIT = 1000
_HISTORY_FEATURES = [
    "arr_flights",
    "delay_rate",
    "pair_lag1",
    "airport_lag1",
    "carrier_lag1",
]


def to_feature_documents(gold_df: DataFrame) -> DataFrame:
    """Convert gold rows to documents with the key columns, a `features` struct and the feature version."""
    require_columns(
        gold_df.columns,
        [*ORIGIN_MONTH, *STORED_FEATURES, "feature_version"],
        "the gold feature table",
    )
    return gold_df.select(
        "carrier",
        F.col("origin_airport").alias("airport"),
        *YEAR_MONTH,
        F.struct(*STORED_FEATURES).alias("features"),
        "feature_version",
    )


def read_feature_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive feature documents on the fly from the raw delay reports in `data_dir`."""
    return to_feature_documents(read_gold_features(spark, data_dir))


def write_feature_store(gold_df: DataFrame, target: str) -> DataFrame:
    """Overwrite the store with the documents from `gold_df`, adding a `created_at` timestamp.

    Documents are sorted by airport so that Parquet statistics enable data skipping on that column.
    """
    documents_df = to_feature_documents(gold_df).withColumn(
        "created_at", F.current_timestamp()
    )
    return VersionedTable(gold_df.sparkSession, target).replace(
        documents_df.orderBy("airport", "carrier", *YEAR_MONTH)
    )


def prune_to_requested_airports(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter the store to the requested airports for data skipping, unless there are too many to push down."""
    airports = [
        row[0]
        for row in requests.select("airport").distinct().take(MAX_INDEXED_AIRPORTS + 1)
    ]
    return (
        store.filter(F.col("airport").isin(airports))
        if len(airports) <= MAX_INDEXED_AIRPORTS
        else store
    )


def publish_features(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish a gold feature table to the feature store and verify that the row counts match."""
    gold_df = read_path(spark, source)
    store = write_feature_store(gold_df, target)
    if (store_count := store.count()) != (gold_count := gold_df.count()):
        raise RuntimeError(
            f"the store holds {store_count} documents, but gold has {gold_count} rows"
        )
    return store


def reconcile_feature_store(gold_df: DataFrame, store: DataFrame) -> DataFrame:
    """Count the store's missing, extra and stale documents per year, compared with the gold table."""
    expected_df = to_feature_documents(gold_df).select(
        *ROUTE_MONTH, F.col("features").alias("current")
    )
    actual_df = store.select(*ROUTE_MONTH, F.col("features").alias("stored"))
    expected = F.col("current")
    actual = F.col("stored")
    has_mismatch = F.greatest(
        *(expected[name] != actual[name] for name in ("arr_flights", "is_delayed")),
        *(
            F.abs(expected[name] - actual[name]) > RATE_TOLERANCE
            for name in ["delay_rate", *LAG_FEATURES]
        ),
    )
    in_gold = expected["arr_flights"].isNotNull()
    in_store = actual["arr_flights"].isNotNull()
    return (
        expected_df.join(actual_df, ROUTE_MONTH, "full")
        .groupBy("year")
        .agg(
            F.count_if(in_gold).alias("gold_rows"),
            F.count_if(in_store).alias("store_rows"),
            F.count_if(~in_store).alias("missing_rows"),
            F.count_if(~in_gold).alias("extra_rows"),
            F.count_if(has_mismatch).alias("differing_rows"),
        )
        .withColumn(
            "in_sync", F.greatest("missing_rows", "extra_rows", "differing_rows") == 0
        )
    )


def reconcile_features(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Compare the feature store with the current gold feature table."""
    return reconcile_feature_store(
        read_path(spark, source), read_path(spark, store)
    ).orderBy("year")


def get_earliest_documents(
    store: DataFrame, per: str = "carrier", limit: int = HISTORY_LIMIT
) -> DataFrame:
    """Return the earliest `limit` documents per carrier or airport, ranked chronologically.

    Cumulative monthly counts give the month in which each group reaches the limit, so later months are never sorted.
    """
    secondary_key = "airport" if per == "carrier" else "carrier"
    history_df = materialize(
        store.select(*ROUTE_MONTH, *(f"features.{name}" for name in _HISTORY_FEATURES))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(per).orderBy("period")
    ) - F.col("count")
    cutoffs_df = (
        history_df.groupBy(per, period().alias("period"))
        .count()
        .withColumn("earlier", preceding_count)
        .filter(F.col("earlier") < limit)
        .groupBy(per)
        .agg(F.max("period").alias("last_period"))
    )
    candidates_df = join_lookup(
        history_df, cutoffs_df, [per], spread_by=secondary_key
    ).filter(period() <= F.col("last_period"))
    earliest_df = top_per_group(
        candidates_df, [per], [*YEAR_MONTH, secondary_key], limit
    )
    return earliest_df.select(
        per, "place", secondary_key, *YEAR_MONTH, *_HISTORY_FEATURES
    )


def feature_store_publish(
    spark: SparkSession, data_dir: str, gold_df: DataFrame | None = None
) -> DataFrame:
    """Publish the feature store, reusing a stored `gold_df` if given, and return its documents without `created_at`."""
    gold_df = read_gold_features(spark, data_dir) if gold_df is None else gold_df
    return write_feature_store(gold_df, new_scratch_path(spark, "feature-store")).drop(
        "created_at"
    )


def carrier_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's feature history, up to `HISTORY_LIMIT` documents."""
    return get_earliest_documents(read_feature_documents(spark, data_dir))


def airport_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's feature history, up to `HISTORY_LIMIT` documents."""
    return get_earliest_documents(
        read_feature_documents(spark, data_dir), per="airport"
    )
