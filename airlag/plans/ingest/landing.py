"""The landing table definition and the type coercion rules applied to every incoming report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import is_infinite, non_negative, clamp_to_bigint
from airlag.schema import CAUSE_COUNTS, MEASURES, REPORT_FIELDS, REPORT_TYPES
from airlag.sources.tables import AppendTable

# Maximum value of each integer field.
INTEGER_CAPS = {
    "year": 65_535,
    "month": 255,
    **{measure: 4_294_967_295 for measure in MEASURES if measure not in CAUSE_COUNTS},
}

# A report's position in the message log; null for reports loaded from files.
_LOG_POSITION_TYPES = {"shard": "int", "shard_offset": "bigint", "sent_at": "timestamp"}


def report_id() -> Column:
    """Build the report ID by concatenating year, zero-padded month, carrier and airport."""
    padding = F.when(F.col("month") < 10, "0").otherwise("")
    return F.concat(
        F.col("year").cast("string"),
        padding,
        F.col("month").cast("string"),
        "carrier",
        "airport",
    )


def cast_numeric_fields(df: DataFrame) -> DataFrame:
    """Cast the numeric report fields from doubles, and flag rows to reject as `infinite`.

    Null and negative values become 0. Integer fields are truncated and capped, but
    cannot represent infinity.
    """
    return df.withColumns(
        {
            **{name: non_negative(name) for name in CAUSE_COUNTS},
            **{
                name: clamp_to_bigint(name, cap).cast(REPORT_TYPES[name])
                for name, cap in INTEGER_CAPS.items()
            },
            "infinite": F.greatest(*map(is_infinite, INTEGER_CAPS)),
        }
    )


def landing_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of typed, uncleaned reports, with one `load` partition per file batch or day of messages."""
    column_types = {
        "row_id": "bigint",
        "id": "string",
        **REPORT_TYPES,
        "ingestion_timestamp": "timestamp",
        **_LOG_POSITION_TYPES,
    }
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return AppendTable(spark, path, f"{schema}, load string", partition_by="load")


def to_landing_schema(
    reports: DataFrame, row_id: Column, landed_at: Column
) -> DataFrame:
    """Project reports to the landing schema. Downstream deduplication keeps the latest `(landed_at, row_id)` per route-month."""
    log_position_columns = [
        name if name in reports.columns else F.lit(None).cast(data_type).alias(name)
        for name, data_type in _LOG_POSITION_TYPES.items()
    ]
    return reports.select(
        row_id.alias("row_id"),
        "id",
        *REPORT_FIELDS,
        landed_at.alias("ingestion_timestamp"),
        *log_position_columns,
    )


def get_landing_stats(landing: AppendTable) -> dict:
    """Return the landing table's row count and year range."""
    aggs = [
        F.count("*").alias("rows"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    ]
    return landing.read().agg(*aggs).first().asDict()
