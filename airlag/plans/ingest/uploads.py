"""Parse analysts' CSV uploads, stored one row per line and with varying schemas, into one typed table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import divide_with_min_denominator
from airlag.functions.coercion import (
    exact_int,
    finite_or_null,
    null_to_empty,
    parse_number,
)
from airlag.functions.csv_records import split_csv_record, unquote_csv_cell
from airlag.operators.lookup import join_lookup
from airlag.operators.projection import with_columns_once
from airlag.schema import OUTCOME_MEASURES, ROUTE, TRAINING_COLUMNS, YEAR_MONTH
from airlag.sources.datasets import read_path, read_table, table_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Aliases for the required columns. If several match a column, the first one listed takes precedence.
ALIASES = {
    "origin_airport": "airport",
    **{name.upper(): name for name in TRAINING_COLUMNS},
}
HEADER_LINE = 1
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def _is_data_line() -> Column:
    return (F.col("line_no") != HEADER_LINE) & (F.col("line_text") != "")


def apply_aliases(column_names: Column) -> Column:
    """Map aliases in an array to canonical column names, unless that name or a higher-priority alias is present."""

    def resolve_alias(name: Column) -> Column:
        result = name
        preferred_names = {canonical: [canonical] for canonical in ALIASES.values()}
        for alias, canonical in ALIASES.items():
            is_missing = ~F.arrays_overlap(
                column_names, F.lit(preferred_names[canonical])
            )
            result = F.when((name == alias) & is_missing, canonical).otherwise(result)
            preferred_names[canonical].append(alias)
        return result

    return F.transform(column_names, resolve_alias)


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return each upload's column names, missing required columns and target leakage columns."""
    line_counts = lines.groupBy("upload_id").agg(
        F.count_if(_is_data_line()).alias("data_lines")
    )
    headers = lines.filter(F.col("line_no") == HEADER_LINE).select(
        "upload_id", "line_text"
    )

    header = F.regexp_replace(null_to_empty("line_text"), _BYTE_ORDER_MARK, "")
    raw_names = F.when(header == "", F.array()).otherwise(
        F.transform(split_csv_record(header), unquote_csv_cell)
    )
    uploads = with_columns_once(
        line_counts.join(headers, "upload_id", "left"), {"written": raw_names}
    )
    uploads = with_columns_once(
        uploads, {"column_names": apply_aliases(F.col("written"))}
    )

    missing_columns = F.array_except(F.lit(sorted(TRAINING_COLUMNS)), "column_names")
    return uploads.select(
        "upload_id",
        "column_names",
        missing_columns.alias("missing_columns"),
        F.array_intersect(F.lit(sorted(OUTCOME_MEASURES)), "column_names").alias(
            "leakage_columns"
        ),
        (F.size(missing_columns) == 0).alias("accepted"),
        "data_lines",
    )


def parse_upload_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the training columns from each data line of the uploads accepted by `validate_headers`.

    Missing, empty and invalid numeric values become null: unlike the landing table, training
    must distinguish a missing value from 0.
    """
    positions = F.array(
        *(
            F.array_position("column_names", name).cast("int") - 1
            for name in TRAINING_COLUMNS
        )
    )
    positions_by_upload = headers.filter("accepted").select(
        "upload_id", positions.alias("positions")
    )
    records = join_lookup(
        lines.filter(_is_data_line()),
        positions_by_upload,
        ["upload_id"],
        spread_by="line_no",
        how="inner",
    )
    records = records.withColumn("cells", split_csv_record(F.col("line_text")))

    raw_columns = {
        name: unquote_csv_cell(F.get("cells", F.col("positions")[i]))
        for i, name in enumerate(TRAINING_COLUMNS)
    }
    numeric_columns = {
        name: parse_number(F.col(name))
        for name in TRAINING_COLUMNS
        if name not in ROUTE
    }
    flights = finite_or_null(F.col("arr_flights"))
    delayed = finite_or_null(F.col("arr_del15"))
    return (
        records.withColumns(raw_columns)
        .withColumns(numeric_columns)
        .select(
            "upload_id",
            "line_no",
            *(exact_int(F.col(name)).alias(name) for name in YEAR_MONTH),
            *(F.nullif(F.col(name), F.lit("")).alias(name) for name in ROUTE),
            flights.alias("arr_flights"),
            delayed.alias("arr_del15"),
            divide_with_min_denominator(delayed, flights).alias("delay_rate"),
        )
    )


def load_uploads(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the typed rows of all accepted uploads.

    Rejected uploads and their missing columns are written to the table `<target>/refused`.
    """
    lines = read_path(spark, source)
    headers = VersionedTable(spark, f"{target}/headers").replace(
        validate_headers(lines)
    )
    rejected = headers.filter(~F.col("accepted")).select("upload_id", "missing_columns")
    if (
        rejected_count := VersionedTable(spark, f"{target}/refused")
        .replace(rejected)
        .count()
    ):
        log.warning(
            "%d uploads lack required columns; they are listed in %s/refused",
            rejected_count,
            target,
        )
    return VersionedTable(spark, target).replace(parse_upload_rows(lines, headers))


def upload_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header against the required training columns."""
    return validate_headers(read_table(spark, data_dir, "csv_uploads"))


def upload_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accepted uploads into one typed training table."""
    return load_uploads(
        spark, table_path(data_dir, "csv_uploads"), new_scratch_path(spark, "uploads")
    )
