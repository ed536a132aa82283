"""Aggregate the daily feed into monthly rows for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.schema import ROUTE, TRAINING_COLUMNS
from airlag.sources.csv_files import write_csv
from airlag.sources.datasets import read_path, table_path
from airlag.sources.workspace import materialize, new_scratch_path


def compute_monthly_totals(daily: DataFrame) -> DataFrame:
    """Sum arrivals per route and month, and count the distinct `days` with data."""
    # A bitmask with one bit per day of the month counts distinct days without a second shuffle.
    day_bitmask = F.bit_or(F.expr("shiftleft(1L, dayofmonth(flight_date))"))
    return (
        daily.dropna(subset=["flight_date", *ROUTE])
        .groupBy(
            *ROUTE,
            F.year("flight_date").alias("year"),
            F.month("flight_date").alias("month")
        )
        .agg(
            total("arr_flights").alias("arr_flights"),
            total("arr_del15").alias("arr_del15"),
            F.bit_count(day_bitmask).alias("days"),
        )
    )


def export_monthly_totals(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Aggregate daily counts by month and write them as CSV training data."""
    monthly = materialize(compute_monthly_totals(read_path(spark, source)))
    write_csv(monthly.select(*TRAINING_COLUMNS), target)
    return monthly


def daily_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the monthly totals of the daily feed."""
    return export_monthly_totals(
        spark, table_path(data_dir, "daily_flights"), new_scratch_path(spark, "monthly")
    )
