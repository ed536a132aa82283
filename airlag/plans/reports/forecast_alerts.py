"""Monthly alert reports from the stored forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.risk import ALERT_CUTOFF, alert_level, percent_risk_score
from airlag.operators.ranking import top_per_group
from airlag.operators.running import with_row_number
from airlag.plans.reports.forecasts import get_latest_forecasts, read_forecasts
from airlag.schema import FORECAST_YEAR, ORIGIN_MONTH, YEAR_MONTH
from airlag.sources.csv_files import write_csv
from airlag.sources.datasets import read_path, table_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import materialize, new_scratch_path


def with_alert_columns(
    forecasts_df: DataFrame, cutoff: float = ALERT_CUTOFF
) -> DataFrame:
    """Derive the alert flag, risk score and alert level, treating the predicted delay rate as a probability."""
    probability = F.col("predicted_delay_rate")
    return forecasts_df.select(
        *ORIGIN_MONTH,
        probability.alias("probability"),
        (probability >= cutoff).cast("int").alias("prediction"),
        percent_risk_score(probability).alias("risk_score"),
        alert_level(percent_risk_score(probability)).alias("alert_level"),
    )


def _report_order() -> list:
    """Return the report's sort keys. Sorting by descending probability puts alerts first."""
    return [F.desc("probability"), "carrier", "origin_airport"]


def with_monthly_rank(scored_df: DataFrame) -> DataFrame:
    """Add each row's rank within its month as `place`."""
    return with_row_number(scored_df, YEAR_MONTH, _report_order()).drop("group_size")


def write_alert_reports(
    spark: SparkSession,
    source: str,
    target: str,
    year: int,
    cutoff: float = ALERT_CUTOFF,
) -> DataFrame:
    """Write a year's forecasts as one CSV report per month, and store those that raise an alert."""
    forecasts_df = get_latest_forecasts(
        read_path(spark, source), through="predicted_delay_rate"
    ).filter(F.col("year") == year)
    report_df = materialize(with_monthly_rank(with_alert_columns(forecasts_df, cutoff)))
    export_df = report_df.withColumn(
        "report_month", F.format_string("%d-%02d", *YEAR_MONTH)
    )
    write_csv(
        export_df.orderBy("report_month", "place"),
        f"{target}/reports",
        partition_by=["report_month"],
    )
    VersionedTable(spark, f"{target}/alerts").replace(
        report_df.filter(F.col("prediction") == 1)
    )
    return report_df


def summarise_alert_levels(scored_df: DataFrame) -> DataFrame:
    return scored_df.groupBy("month", "alert_level").agg(
        F.count("*").alias("forecasts"),
        F.avg("probability").alias("avg_probability"),
        F.avg("risk_score").alias("avg_risk_score"),
    )


def build_monthly_digests(scored_df: DataFrame, count: int = 10) -> DataFrame:
    """Return each month's route count (`routes`), alert count (`alerts`) and highest-risk routes (`riskiest`)."""
    counts_df = scored_df.groupBy(*YEAR_MONTH).agg(
        F.count("*").alias("routes"), F.sum("prediction").alias("alerts")
    )
    route_struct = F.struct(
        "place", "carrier", "origin_airport", "probability", "risk_score", "alert_level"
    )
    top_routes_by_month = top_per_group(
        scored_df, YEAR_MONTH, _report_order(), count
    ).groupBy(*YEAR_MONTH)
    return counts_df.join(
        top_routes_by_month.agg(
            F.sort_array(F.collect_list(route_struct)).alias("riskiest")
        ),
        YEAR_MONTH,
    )


def _read_forecast_year_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_alert_columns(
        read_forecasts(
            spark, data_dir, through="predicted_delay_rate", year=FORECAST_YEAR
        )
    )


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly alert reports for the forecast year."""
    source_path = table_path(data_dir, "ml_predictions")
    return write_alert_reports(
        spark, source_path, new_scratch_path(spark, "alert-reports"), FORECAST_YEAR
    )


def alert_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of alert levels for each month of the forecast year."""
    return summarise_alert_levels(_read_forecast_year_alerts(spark, data_dir))


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification digest for each month of the forecast year."""
    return build_monthly_digests(_read_forecast_year_alerts(spark, data_dir))
