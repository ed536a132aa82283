"""Audit queries on the raw landing table, before cleaning and deduplication."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import rounded_percent, total
from airlag.functions.coercion import null_to_empty
from airlag.operators.projection import stack_variants
from airlag.operators.ranking import top_per_group
from airlag.schema import ROUTE
from airlag.sources.datasets import read_table

_VOLUME_COLUMNS = {
    "total_flights": "arr_flights",
    "total_delayed": "arr_del15",
    "total_cancelled": "arr_cancelled",
}


def compute_yearly_totals(flights: DataFrame) -> DataFrame:
    """Compute record counts, flight volumes and rates per year, plus a grand total with scope 'all'."""
    yearly_totals = flights.groupBy("year").agg(
        F.count("*").alias("records"),
        *(total(measure).alias(name) for name, measure in _VOLUME_COLUMNS.items()),
    )
    year = F.col("year")
    per_year = yearly_totals.select(
        F.coalesce(year.cast("string"), F.lit("unknown")).alias("scope"),
        "records",
        year.alias("min_year"),
        year.alias("max_year"),
        *_VOLUME_COLUMNS,
    )
    overall = yearly_totals.agg(
        F.lit("all").alias("scope"),
        F.min(year).alias("min_year"),
        F.max(year).alias("max_year"),
        *(total(name).alias(name) for name in ["records", *_VOLUME_COLUMNS]),
    )
    return per_year.unionByName(overall).withColumns(
        {
            "delay_pct": rounded_percent(
                F.col("total_delayed"), F.col("total_flights")
            ),
            "cancel_pct": rounded_percent(
                F.col("total_cancelled"), F.col("total_flights")
            ),
        }
    )


def group_by_carrier_and_airport(flights: DataFrame) -> GroupedData:
    """Unpivot each report into a carrier row and an airport row, then group by `kind`, `code` and `name`."""
    dimensions = {
        kind: {"code": null_to_empty(kind), "name": null_to_empty(f"{kind}_name")}
        for kind in ROUTE
    }
    return flights.select("*", stack_variants("kind", dimensions)).groupBy(
        "kind", "code", "name"
    )


def get_top_by_record_count(flights: DataFrame, top_n: int = 10) -> DataFrame:
    record_counts = group_by_carrier_and_airport(flights).agg(
        F.count("*").alias("records")
    )
    top_ranked = top_per_group(
        record_counts, ["kind"], [F.desc("records"), "code", "name"], top_n
    )
    return top_ranked.select("kind", "place", "code", "name", "records")


def load_audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly and overall totals for the landing table."""
    return compute_yearly_totals(read_table(spark, data_dir, "flights"))


def load_audit_top_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten airports and top ten carriers by record count in the landing table."""
    return get_top_by_record_count(read_table(spark, data_dir, "flights"))
