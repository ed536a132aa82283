"""Silver layer: one validated, cleaned report per route and month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import safe_divide, total
from airlag.functions.coercion import null_to_empty, null_to_zero
from airlag.functions.filters import all_of, first_matching_condition
from airlag.operators.ranking import latest_per_key
from airlag.schema import CAUSE_COUNTS, ROUTE, ROUTE_MONTH, YEAR_MONTH
from airlag.sources.datasets import read_path, read_table
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import materialize, new_scratch_path

DETAIL_MEASURES = [*CAUSE_COUNTS, "arr_cancelled", "arr_diverted", "arr_delay"]


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid report must satisfy, keyed by rejection reason."""
    return {
        "no_year": F.col("year").isNotNull(),
        "bad_month": F.col("month").between(1, 12),
        "no_carrier": F.col("carrier") != "",
        "no_airport": F.col("airport") != "",
        "no_flights": F.col("arr_flights") > 0,
    }


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a valid route-month key and at least one arrival."""
    return reports.filter(all_of(_validation_rules().values()))


def delay_rate() -> Column:
    """Return the fraction of arrivals that were delayed. Bad source data can make it exceed 1."""
    return safe_divide("arr_del15", "arr_flights").alias("delay_rate")


def clean_reports(landing: DataFrame) -> DataFrame:
    """Build silver rows by keeping the latest valid report per route-month and filling nulls."""
    latest_reports = latest_per_key(
        filter_valid_reports(landing), ROUTE_MONTH, ["ingestion_timestamp", "row_id"]
    )
    return latest_reports.select(
        *YEAR_MONTH,
        "carrier",
        null_to_empty("carrier_name").alias("carrier_name"),
        "airport",
        null_to_empty("airport_name").alias("airport_name"),
        "arr_flights",
        null_to_zero("arr_del15").alias("arr_del15"),
        delay_rate(),
        *(null_to_zero(measure).alias(measure) for measure in DETAIL_MEASURES),
        F.when(F.col("arr_del15").isNull(), 0.5)
        .otherwise(1.0)
        .alias("data_quality_score"),
        F.col("row_id").alias("bronze_id"),
        "ingestion_timestamp",
    )


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver on the fly from the landing table in `data_dir`."""
    return clean_reports(read_table(spark, data_dir, "flights"))


def materialize_monthly_rates(silver: DataFrame) -> DataFrame:
    """Materialize the counts per route-month and add the delay rate, for jobs that scan them repeatedly."""
    return materialize(silver.select(*ROUTE_MONTH, "arr_flights", "arr_del15")).select(
        "*", delay_rate()
    )


def yearly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table partitioned by year, the layout used downstream of silver."""
    return VersionedTable(spark, path, partition_by="year")


def silver_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the silver table, partitioned by year and bucketed by route to support upserts.

    Sorting co-locates each route's reports, so their codes and names compress well in downstream shuffles.
    """
    return VersionedTable(
        spark,
        path,
        partition_by="year",
        bucket_by=ROUTE,
        sort_by=["airport", "carrier", "month"],
    )


def gold_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a gold table that skips rebalancing on write, as its rows are wide and evenly distributed after windowing."""
    return VersionedTable(spark, path, partition_by="year", rebalance=False)


def merge_into_silver(new_reports: DataFrame, silver: VersionedTable) -> DataFrame:
    """Upsert newly ingested reports, and return the merged table with each row's `outcome`.

    The result matches a full rebuild from all reports, so the merge is idempotent.
    Only buckets with new reports are rewritten and compared.
    """
    version = F.struct("ingestion_timestamp", "bronze_id")
    previous_version = F.col("previous")
    previous_columns = {"previous": version, "previous_delay_rate": F.col("delay_rate")}
    affected_partitions = silver.partitions_of(filter_valid_reports(new_reports))
    previous_rows = (
        silver.read_partitions(affected_partitions)
        .withColumns(previous_columns)
        .select(*ROUTE_MONTH, *previous_columns)
    )
    silver.upsert(clean_reports(new_reports), ROUTE_MONTH, [version])

    joined = silver.read_partitions(affected_partitions).join(
        previous_rows, ROUTE_MONTH, "left"
    )
    outcome = (
        F.when(previous_version.isNull(), "inserted")
        .when(previous_version != version, "updated")
        .otherwise("unchanged")
    )
    merged = joined.unionByName(
        silver.read_other_partitions(affected_partitions).withColumns(previous_columns)
    )
    return merged.withColumn("outcome", outcome).select(
        *ROUTE_MONTH,
        "arr_flights",
        "arr_del15",
        "delay_rate",
        "bronze_id",
        "outcome",
        "previous_delay_rate",
    )


def merge_landed(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge a landing table into a stored silver table, and count rows by outcome."""
    return (
        merge_into_silver(read_path(spark, source), silver_table(spark, target))
        .groupBy("outcome")
        .count()
    )


def count_row_outcomes(landing: DataFrame) -> DataFrame:
    """Count the landing rows that are kept, superseded by a later report, or rejected by each rule."""
    rules = _validation_rules()
    first_failed_rule = first_matching_condition(
        {name: ~rule.eqNullSafe(True) for name, rule in rules.items()}
    )
    rejection = F.col("rejection")
    report_count = F.col("reports")
    # Group rejected rows by failed rule and valid rows by route-month.
    groups = (
        landing.withColumn("rejection", first_failed_rule)
        .groupBy(
            rejection,
            *(F.when(rejection.isNull(), F.col(name)) for name in ROUTE_MONTH),
        )
        .agg(F.count("*").alias("reports"))
    )
    counts = groups.agg(
        total(report_count).alias("landed"),
        *(total(F.when(rejection == name, report_count)).alias(name) for name in rules),
        total(F.when(rejection.isNull(), report_count - 1)).alias("superseded"),
        F.count_if(rejection.isNull()).alias("kept"),
    )
    outcomes = counts.unpivot("landed", None, "outcome", "records")
    return outcomes.select(
        "outcome", "records", safe_divide("records", "landed").alias("share")
    )


def write_silver(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Write and return a new silver table built from the landing table in `data_dir`."""
    silver = silver_table(spark, new_scratch_path(spark, "silver"))
    silver.replace(read_silver(spark, data_dir))
    return silver


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the silver table."""
    return write_silver(spark, data_dir).read().drop("ingestion_timestamp")


def silver_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landing rows by the outcome of silver validation and deduplication."""
    return count_row_outcomes(read_table(spark, data_dir, "flights"))
