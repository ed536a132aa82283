"""Bronze layer: a raw snapshot of the landing table that gives downstream layers a stable input."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.operators.lookup import join_lookup
from airlag.schema import REPORT_FIELDS
from airlag.sources.datasets import read_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeSyncResult:
    """Metrics for a full sync; `flights_after` is a control total of arrivals in bronze."""

    source_rows: int
    rows_before: int
    reloaded: bool
    rows_after: int
    flights_after: int


@dataclass(frozen=True)
class BronzeIncrementalSyncResult:
    """Row counts for an incremental sync."""

    source_rows: int
    added_rows: int
    rows_after: int


def bronze_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path)


def to_bronze_schema(landing: DataFrame, source_name: str) -> DataFrame:
    return landing.select(
        "row_id",
        "id",
        *REPORT_FIELDS,
        "ingestion_timestamp",
        F.lit(source_name).alias("source_file"),
    )


def sync_bronze(
    landing: DataFrame, bronze: VersionedTable, source_name: str
) -> BronzeSyncResult:
    """Fully reload bronze, tagging rows with `source_name`, if the landing table has more rows.

    The landing table is append-only, so an unchanged row count means unchanged content.
    """
    source_rows = landing.count()
    rows_before = bronze.read().count() if bronze.exists() else 0
    needs_reload = source_rows > rows_before
    if needs_reload:
        bronze.replace(to_bronze_schema(landing, source_name))
    totals_after = (
        bronze.read().agg(F.count("*"), total("arr_flights")).first()
        if bronze.exists()
        else (0, 0)
    )
    return BronzeSyncResult(source_rows, rows_before, needs_reload, *totals_after)


def append_new_rows(
    landing: DataFrame, bronze: VersionedTable, source_name: str
) -> BronzeIncrementalSyncResult:
    """Append landing rows whose `row_id` is not in bronze, regardless of age, and tag them with `source_name`.

    Only row IDs are compared, and nothing is written if there are no new rows.
    """
    existing_ids = (bronze.read() if bronze.exists() else landing.limit(0)).select(
        "row_id"
    )
    new_ids = materialize(
        landing.select("row_id").join(existing_ids, "row_id", "left_anti")
    )
    if added_count := new_ids.count():
        new_rows = (
            join_lookup(landing, new_ids, ["row_id"], how="left_semi")
            if bronze.exists()
            else landing
        )
        bronze.append(to_bronze_schema(new_rows, source_name))
    result = BronzeIncrementalSyncResult(
        landing.count(), added_count, existing_ids.count() + added_count
    )
    log.info("synced %s: %s", source_name, result)
    return result


def extend_bronze(
    spark: SparkSession, source: str, target: str
) -> BronzeIncrementalSyncResult:
    """Incrementally load new rows from a landing table into a bronze table."""
    return append_new_rows(
        read_path(spark, source), bronze_table(spark, target), source
    )
