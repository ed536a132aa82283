"""Load historical monthly delay reports from CSV files into the landing table."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import null_to_empty, parse_number, strip
from airlag.operators.projection import with_columns_once
from airlag.plans.ingest.landing import (
    to_landing_schema,
    get_landing_stats,
    landing_table,
    report_id,
    cast_numeric_fields,
)
from airlag.schema import NUMERIC_FIELDS, REPORT_FIELDS, TEXT_FIELDS, TRAINING_COLUMNS
from airlag.sources import files
from airlag.sources.csv_files import read_csv_files
from airlag.sources.tables import AppendTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HistoryLoadResult:
    """Row counts for one load, with landing table statistics from before and after it."""

    processed: int
    loaded: int
    skipped: int
    before: dict
    after: dict


def coerce_history(
    raw_df: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Cast string columns to the report schema. A row is skipped only if an integer field is infinite.

    Missing columns are treated as empty. `observation` collects the `processed` and `skipped` counts.
    """
    missing_columns = {
        name: F.lit("") for name in REPORT_FIELDS if name not in raw_df.columns
    }
    numeric_columns = {name: parse_number(F.col(name)) for name in NUMERIC_FIELDS}
    typed = cast_numeric_fields(
        with_columns_once(
            raw_df.withColumns(missing_columns).select(*REPORT_FIELDS), numeric_columns
        )
    )
    if observation is not None:
        typed = typed.observe(
            observation,
            F.count("*").alias("processed"),
            F.count_if("infinite").alias("skipped"),
        )
    return (
        typed.filter(~F.col("infinite"))
        .withColumns({name: strip(null_to_empty(name)) for name in TEXT_FIELDS})
        .select(report_id().alias("id"), *REPORT_FIELDS)
    )


def _generate_row_id(landing: AppendTable) -> Column:
    """Generate file row IDs that increase from the minimum bigint, to avoid colliding with message row IDs."""
    file_rows = landing.read().filter(F.col("row_id") < 0)
    max_row_id = file_rows.agg(F.max("row_id")).first()[0] if landing.exists() else None
    return F.monotonically_increasing_id() + ((max_row_id or -(2**63)) + 1)


def load_history(
    spark: SparkSession,
    source: str,
    target: str,
    delivery: str | None = None,
    line_breaks: bool = True,
) -> HistoryLoadResult:
    """Incrementally load new CSV files from `source` into the landing table.

    Files are identified by full path, size and modification time; a new `delivery` name loads them
    again. Each call commits its files atomically. Disable `line_breaks` if there are no multiline
    values, so that large files are read in parallel.
    """
    landing = landing_table(spark, target)
    stats_before = get_landing_stats(landing)
    loaded_files = {
        tuple(file)
        for metadata in landing.notes()
        if metadata["delivery"] == delivery
        for file in metadata["files"]
    }
    new_files = [
        file
        for file in files.list_data_files(spark, source)
        if file not in loaded_files
    ]
    if not new_files:
        log.info("all files at %s are loaded already", source)
        return HistoryLoadResult(0, 0, 0, stats_before, stats_before)

    observation = Observation()
    metadata = {"delivery": delivery, "files": new_files}
    reports = coerce_history(
        read_csv_files(
            spark, [file.path for file in new_files], TRAINING_COLUMNS, line_breaks
        ),
        observation,
    )
    landing_rows = to_landing_schema(
        reports, _generate_row_id(landing), F.current_timestamp()
    )
    landing.add_partition(
        landing_rows, f"history-{files.short_digest(metadata)}", metadata
    )

    processed = observation.get["processed"]
    skipped = observation.get["skipped"]
    result = HistoryLoadResult(
        processed,
        processed - skipped,
        skipped,
        stats_before,
        get_landing_stats(landing),
    )
    log.info("loaded %s: %s", source, result)
    return result
