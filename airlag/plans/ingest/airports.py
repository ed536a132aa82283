"""Reload the airport coordinates table. A file with any invalid coordinate is rejected entirely."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import finite_or_null, null_to_empty, parse_number
from airlag.operators.lookup import join_lookup
from airlag.operators.ranking import top_n
from airlag.sources.csv_files import read_csv
from airlag.sources.datasets import read_table
from airlag.sources.tables import VersionedTable

log = logging.getLogger(__name__)

TEXT_COLUMNS = ["airport_code", "airport_full_name", "city", "state", "country_code"]
COORDINATES = ["latitude", "longitude"]
PREVIEW_ROWS = 10


@dataclass(frozen=True)
class AirportLoadResult:
    """Summary of one reload. `refusals` is the path of the table listing every rejected file."""

    rows: int
    first_airports: list[dict]
    refused_files: int
    first_refusals: list[dict]
    refusals: str


def refused_files(raw_airports: DataFrame) -> DataFrame:
    """Return one row per `source_file` with an unparseable or non-finite coordinate, including a sample value."""
    return (
        raw_airports.unpivot("source_file", COORDINATES, "bad_column", "bad_value")
        .filter(finite_or_null(parse_number(F.col("bad_value"))).isNull())
        .groupBy("source_file")
        .agg(
            F.count("*").alias("bad_cells"),
            F.max(F.struct("bad_value", "bad_column")).alias("example"),
        )
        .select("source_file", "bad_cells", "example.bad_column", "example.bad_value")
    )


def accepted_airports(
    raw_airports: DataFrame, rejected: DataFrame | None = None
) -> DataFrame:
    """Return typed rows from all files that were not rejected."""
    rejected = refused_files(raw_airports) if rejected is None else rejected
    accepted = join_lookup(
        raw_airports,
        rejected.select("source_file"),
        ["source_file"],
        "airport_code",
        how="left_anti",
    )
    return accepted.select(
        *(null_to_empty(name).alias(name) for name in TEXT_COLUMNS),
        *(parse_number(F.col(name)).alias(name) for name in COORDINATES),
        "source_file",
    )


def load_airports(
    spark: SparkSession, source: str, target: str, line_breaks: bool = True
) -> AirportLoadResult:
    """Overwrite the airport table with the contents of the valid CSV files at `source`.

    Disable `line_breaks` if there are no multiline fields, so that large files can be read in parallel.
    """
    raw_airports = read_csv(spark, source, [*TEXT_COLUMNS, *COORDINATES], line_breaks)
    rejects_table = VersionedTable(spark, f"{target}/refused")
    rejected = rejects_table.replace(refused_files(raw_airports))
    airports = VersionedTable(spark, target).replace(
        accepted_airports(raw_airports, rejected)
    )
    result = AirportLoadResult(
        airports.count(),
        _collect_preview(airports),
        rejected.count(),
        _collect_preview(rejected),
        rejects_table.path,
    )
    log.info("loaded %s: %s", source, result)
    return result


def _collect_preview(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.orderBy(*df.columns).take(PREVIEW_ROWS)]


def get_top_states(airports: DataFrame, count: int = 10) -> DataFrame:
    state_counts = (
        airports.filter(F.col("state") != "Unknown")
        .groupBy("state")
        .agg(F.count("*").alias("airports"))
    )
    return top_n(state_counts, [F.desc("airports"), "state"], count).select(
        "place", "state", "airports"
    )


def airports_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most loaded airports, excluding the 'Unknown' placeholder."""
    return get_top_states(
        accepted_airports(read_table(spark, data_dir, "airports_csv"))
    )
