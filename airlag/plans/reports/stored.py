"""Dashboard reports, each computed from one stored table without rebuilding any layer."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.functions.calendar import utc_date
from airlag.functions.filters import matching
from airlag.plans.medallion.silver import clean_reports, silver_table
from airlag.plans.reports import forecasts
from airlag.plans.reports.cost import delay_costs
from airlag.plans.reports.delay_patterns import rates_by_month, rates_by_year
from airlag.plans.serving.prediction_log import history_pages, log_table
from airlag.schema import FORECAST_YEAR, require_columns
from airlag.sources.datasets import read_path, read_table, table_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path

# Report name -> (source table, transformation).
REPORTS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "delay_cost_report": ("landing", delay_costs),
    "yearly_delay_trend": ("silver", rates_by_year),
    "month_seasonality": ("silver", rates_by_month),
    "forecast_summary": ("forecasts", forecasts.monitoring_summary),
    "forecast_monthly_risk": ("forecasts", forecasts.risk_by_month),
    "forecast_classification_stats": ("forecasts", forecasts.risk_by_category),
    "forecast_search": ("forecasts", forecasts.search),
    "top_risk_routes": ("forecasts", forecasts.riskiest_routes),
    "route_explanations": ("forecasts", forecasts.explain_routes),
    "global_explainability": ("forecasts", forecasts.common_explanations),
    "prediction_history_pages": ("log", history_pages),
}


@dataclass(frozen=True)
class ReportFilter:
    """Filters on a report's source rows. Fields set to None are ignored."""

    carrier: str | None = None
    airport: str | None = None
    year: int | None = None
    month: int | None = None
    risk_category: str | None = None


# Standard dashboard reports: name -> (filter, column summed as a control total).
_STANDARD_REPORTS = {
    "delay_cost_report": (ReportFilter(), "delay_minutes"),
    "yearly_delay_trend": (ReportFilter(), "mean_delay_rate"),
    "forecast_summary": (ReportFilter(), "critical_risk_routes"),
    "forecast_monthly_risk": (ReportFilter(year=FORECAST_YEAR), "total_flights"),
    "forecast_classification_stats": (ReportFilter(year=FORECAST_YEAR), "above_cutoff"),
    "forecast_search": (
        ReportFilter(carrier=forecasts.SEARCH_CARRIER, month=forecasts.SEARCH_MONTH),
        "arr_flights",
    ),
    "prediction_history_pages": (
        ReportFilter(year=FORECAST_YEAR, risk_category="critical"),
        "prediction",
    ),
}


def run_report(
    spark: SparkSession,
    report: str,
    tables: str,
    target: str | None = None,
    wanted: ReportFilter = ReportFilter(),
) -> DataFrame:
    """Run a named report against a directory containing the landing, silver, forecasts and log tables.

    Only the report's source table has to exist. If `target` is given, the full report is written there.
    """
    if report not in REPORTS:
        raise ValueError(f"report must be one of {', '.join(REPORTS)}, not {report!r}")
    table, transform = REPORTS[report]
    source_df = read_path(spark, f"{tables}/{table}")
    column_mapping = (
        {"airport": "origin_airport"} if "origin_airport" in source_df.columns else {}
    )
    filters = {
        column_mapping.get(name, name): value
        for name, value in vars(wanted).items()
        if value is not None
    }
    require_columns(source_df.columns, filters, f"for these filters, the table {table}")
    report_df = transform(source_df.filter(matching(**filters)))
    return VersionedTable(spark, target).replace(report_df) if target else report_df


def stored_layer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four source tables and the standard reports, and return one summary row per report."""
    base_dir = new_scratch_path(spark, "tables")
    landing_df = VersionedTable(spark, f"{base_dir}/landing").replace(
        read_table(spark, data_dir, "flights")
    )
    log_df = read_table(spark, data_dir, "prediction_log").withColumn(
        "day", utc_date("logged_at")
    )
    tables = {
        "landing": landing_df,
        "silver": silver_table(spark, f"{base_dir}/silver").replace(
            clean_reports(landing_df)
        ),
        "forecasts": forecasts.compact_forecasts(
            spark, table_path(data_dir, "ml_predictions"), f"{base_dir}/forecasts"
        ),
        "log": log_table(spark, f"{base_dir}/log").replace(log_df),
    }
    row_counts = {name: df.count() for name, df in tables.items()}

    def write_and_summarise(report: str) -> DataFrame:
        (table, _), (report_filter, control_col) = (
            REPORTS[report],
            _STANDARD_REPORTS[report],
        )
        return run_report(
            spark, report, base_dir, f"{base_dir}/reports/{report}", report_filter
        ).agg(
            F.lit(report).alias("report"),
            F.lit(table).alias("source_table"),
            F.lit(row_counts[table]).cast("long").alias("source_rows"),
            F.count("*").alias("report_rows"),
            total(control_col).cast("double").alias("control_total"),
        )

    return reduce(DataFrame.union, map(write_and_summarise, _STANDARD_REPORTS))
