"""Query, paginate and delete prediction log entries."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.calendar import utc_date
from airlag.functions.coercion import null_to_empty, null_to_zero
from airlag.functions.filters import all_matching_conditions, matching
from airlag.operators.lookup import join_lookup
from airlag.operators.running import with_row_number
from airlag.schema import FORECAST_YEAR, MODEL_FEATURES, ROUTE, ROUTE_MONTH, YEAR_MONTH
from airlag.sources.datasets import read_path, read_table, table_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = [
    *ROUTE_MONTH,
    "prediction",
    "risk_category",
    "model_version",
    "logged_at",
]
PAGE_SIZE = 50
MAX_PAGE_SIZE = 200


@dataclass(frozen=True)
class LogFilter:
    """Filters on log entries. Fields set to None are ignored."""

    carrier: str | None = None
    airport: str | None = None
    risk_category: str | None = None
    year: int | None = None
    month: int | None = None


@dataclass(frozen=True)
class DeletionResult:
    """The number of deleted entries and the requested IDs that were not found in the log."""

    deleted: int
    not_found: int
    unknown_targets: DataFrame


def log_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the log table, partitioned by day and bucketed by request ID so deletes rewrite only affected buckets."""
    return VersionedTable(spark, path, partition_by="day", bucket_by=["request_id"])


def tombstone_table(entries: VersionedTable) -> VersionedTable:
    """Return the table of tombstones (`request_id`, `day`) that prevent deleted entries from being logged again."""
    return VersionedTable(entries.spark, f"{entries.path}/deleted", partition_by="day")


def exclude_deleted(df: DataFrame, entries: VersionedTable) -> DataFrame:
    tombstones = tombstone_table(entries)
    if not tombstones.exists():
        return df
    return df.join(
        tombstones.read_partitions(tombstones.partitions_of(df)),
        "request_id",
        "left_anti",
    )


def _newest_first() -> list:
    return [F.desc_nulls_last("logged_at"), "request_id"]


def _filter_entries(entries: DataFrame, wanted: LogFilter) -> DataFrame:
    fill_exprs = {
        **{
            name: null_to_empty(name)
            for name in [*ROUTE, "risk_category", "model_version"]
        },
        **{name: null_to_zero(name) for name in [*YEAR_MONTH, "prediction"]},
    }
    return (
        entries.filter(matching(**vars(wanted)))
        .select("request_id", *PREDICTION_COLUMNS)
        .withColumns(fill_exprs)
    )


def _validate_pagination(page: int, page_size: int) -> None:
    if page < 1:
        raise ValueError(f"pages count from 1, not {page}")
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the page size must be within 1-{MAX_PAGE_SIZE}, not {page_size}"
        )


def get_history_page(
    entries: DataFrame,
    wanted: LogFilter = LogFilter(),
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of matching entries, newest first, with the `total` count across all pages."""
    _validate_pagination(page, page_size)
    filtered_df = _filter_entries(entries, wanted)
    page_df = (
        filtered_df.orderBy(*_newest_first())
        .offset((page - 1) * page_size)
        .limit(page_size)
    )
    return page_df.select(filtered_df.agg(F.count("*")).scalar().alias("total"), "*")


def history_pages(
    entries: DataFrame, wanted: LogFilter = LogFilter(), page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return every matching entry with its `page`, its position on that page (`place`) and the `total` count."""
    _validate_pagination(1, page_size)
    filtered_df = _filter_entries(entries, wanted)
    row_index = F.col("place") - 1
    return with_row_number(filtered_df, [], _newest_first()).select(
        (F.floor(row_index / page_size) + 1).alias("page"),
        (row_index % page_size + 1).cast("int").alias("place"),
        F.col("group_size").alias("total"),
        *filtered_df.columns,
    )


def _filter_calls_by_type(calls: DataFrame, call_type: str) -> DataFrame:
    return calls.filter(F.col("call_type") == call_type).select(
        "call_id", "target_id", "called_at"
    )


def resolve_lookups(calls: DataFrame, entries: DataFrame) -> DataFrame:
    """Resolve each distinct `get_prediction` call. Entries deleted before the call are reported as not found."""
    lookups_df = _filter_calls_by_type(calls, "get_prediction")
    deletions_df = (
        _filter_calls_by_type(calls, "delete_prediction")
        .groupBy("target_id")
        .agg(F.min("called_at").alias("deleted_at"))
    )
    targets_df = (
        entries.select(
            F.col("request_id").alias("target_id"),
            F.struct(*PREDICTION_COLUMNS).alias("entry"),
        )
        .join(lookups_df.select("target_id").distinct(), "target_id", "left_semi")
        .join(deletions_df, "target_id", "left")
    )
    entry = F.col("entry")
    deleted_at = F.col("deleted_at")
    is_found = entry.isNotNull() & (
        deleted_at.isNull() | (deleted_at >= F.col("called_at"))
    )
    response_cols = (
        F.when(is_found, entry[name]).alias(name) for name in PREDICTION_COLUMNS
    )
    joined_df = join_lookup(
        lookups_df.distinct(), targets_df, ["target_id"], spread_by="call_id"
    )
    return joined_df.select(
        "call_id", "target_id", is_found.alias("found"), *response_cols
    )


def delete_predictions(spark: SparkSession, calls: str, target: str) -> DeletionResult:
    """Delete the entries referenced by `delete_prediction` calls from the stored prediction log.

    Tombstones are written first, so that replaying the same requests doesn't restore the entries.
    """
    table = log_table(spark, target)
    target_ids_df = _filter_calls_by_type(
        read_path(spark, calls), "delete_prediction"
    ).select(F.col("target_id").alias("request_id"))
    existing_df = table.read().select("request_id", "day", F.lit(True).alias("found"))
    targets_df = materialize(
        target_ids_df.dropna().distinct().join(existing_df, "request_id", "left")
    )
    matched_df = targets_df.filter("found")
    unmatched_df = targets_df.filter(F.col("found").isNull()).select("request_id")

    tombstone_table(table).append(matched_df.select("request_id", "day"))
    partitions = table.partitions_of(matched_df)
    table.replace_partitions(
        table.read_partitions(partitions).join(matched_df, "request_id", "left_anti"),
        partitions,
    )
    deleted_count, not_found_count = targets_df.agg(
        F.count("found"), F.count_if(F.col("found").isNull())
    ).first()
    log.info(
        "deleted %d predictions; %d targets were not found",
        deleted_count,
        not_found_count,
    )
    return DeletionResult(deleted_count, not_found_count, unmatched_df)


def build_feature_vectors(entries: DataFrame) -> DataFrame:
    """Build each entry's feature vector in model order, filling missing features with 0 and listing their names."""
    features = F.col("features_used")
    return entries.select(
        "request_id",
        F.array(*(null_to_zero(features[name]) for name in MODEL_FEATURES)).alias(
            "feature_vector"
        ),
        all_matching_conditions(
            {name: features[name].isNull() for name in MODEL_FEATURES}
        ).alias("missing_features"),
    )


def prediction_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of critical-risk predictions for the forecast year."""
    log_filter = LogFilter(risk_category="critical", year=FORECAST_YEAR)
    return history_pages(read_table(spark, data_dir, "prediction_log"), log_filter)


def prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to every `get_prediction` call."""
    return resolve_lookups(
        read_table(spark, data_dir, "api_calls"),
        read_table(spark, data_dir, "prediction_log"),
    )


def prediction_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delete calls to a stored copy of the log and return the remaining entries."""
    table = log_table(spark, new_scratch_path(spark, "prediction-log"))
    table.replace(
        read_table(spark, data_dir, "prediction_log").withColumn(
            "day", utc_date("logged_at")
        )
    )
    delete_predictions(spark, table_path(data_dir, "api_calls"), table.path)
    return table.read().select("request_id", *PREDICTION_COLUMNS)


def logged_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector of every logged prediction, for replay."""
    return build_feature_vectors(read_table(spark, data_dir, "prediction_log"))
