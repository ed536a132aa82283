"""Current state of operator alerts after applying acknowledge and resolve API calls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.functions.filters import matching
from airlag.operators.ranking import top_per_group
from airlag.operators.running import with_row_number
from airlag.schema import ROUTE_MONTH
from airlag.sources.datasets import read_path, read_table

ACKNOWLEDGE = "acknowledge_alert"
RESOLVE = "resolve_alert"
STATUSES = ["active", "acknowledged", "resolved"]


def filter_status_calls(calls: DataFrame) -> DataFrame:
    """Return the calls that acknowledge or resolve an alert, with `target_id` renamed to `id`."""
    status_calls_df = calls.filter(
        F.col("call_type").isin(ACKNOWLEDGE, RESOLVE) & F.col("target_id").isNotNull()
    )
    return status_calls_df.withColumnRenamed("target_id", "id")


def latest_call() -> Column:
    """Return an aggregate expression for an alert's latest call, for use on `filter_status_calls` output."""
    return F.max(F.struct("called_at", "call_id", "call_type"))


def first_call_time(call_type: str) -> Column:
    """Return an aggregate expression for an alert's earliest `call_type` timestamp, for use on `filter_status_calls` output."""
    return F.min(F.when(F.col("call_type") == call_type, F.col("called_at")))


def status_after_call(call: Column) -> Column:
    """Return the status set by a `latest_call` result, or the alert's existing status if there is no call."""
    call_type = call["call_type"]
    return (
        F.when(call_type == ACKNOWLEDGE, "acknowledged")
        .when(call_type == RESOLVE, "resolved")
        .otherwise(F.col("status"))
    )


def with_current_status(alerts: DataFrame, calls: DataFrame) -> DataFrame:
    """Update each alert's `status` and `acknowledged_at` from its acknowledge and resolve calls."""
    updates_df = (
        filter_status_calls(calls)
        .groupBy("id")
        .agg(latest_call().alias("call"), first_call_time(ACKNOWLEDGE).alias("seen"))
    )
    updated_cols = {
        "status": status_after_call(F.col("call")),
        "acknowledged_at": F.coalesce("acknowledged_at", "seen"),
    }
    return (
        alerts.join(updates_df, "id", "left")
        .withColumns(updated_cols)
        .drop("call", "seen")
    )


def _newest_first() -> list:
    return [F.desc("created_at"), "id"]


def count_alerts(alerts: DataFrame) -> DataFrame:
    """Return a single row with total and per-status alert counts, plus maps of counts by severity and by type."""
    facet = F.col("facet")
    value = F.col("value")
    count = F.col("count")

    def build_count_map(facet_name: str) -> Column:
        return F.map_from_entries(
            F.sort_array(
                F.collect_list(F.when(facet == facet_name, F.struct(value, count)))
            )
        )

    counts_df = (
        alerts.unpivot([], ["status", "severity", "alert_type"], "facet", "value")
        .groupBy(facet, value)
        .count()
    )
    return counts_df.agg(
        total(F.when(facet == "status", count)).alias("total"),
        *(
            total(F.when((facet == "status") & (value == status), count)).alias(status)
            for status in STATUSES
        ),
        build_count_map("severity").alias("by_severity"),
        build_count_map("alert_type").alias("by_type"),
    )


def list_alerts(
    alerts: DataFrame,
    alert_type: str | None = None,
    severity: str | None = None,
    status: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """Return the latest `limit` alerts that match all given filters."""
    predicate = matching(alert_type=alert_type, severity=severity, status=status)
    return alerts.filter(predicate).orderBy(*_newest_first()).limit(limit)


def show_alerts(
    spark: SparkSession,
    alerts: str,
    calls: str | None = None,
    alert_type: str | None = None,
    severity: str | None = None,
    status: str | None = None,
    limit: int = 50,
) -> DataFrame:
    """List the latest alerts, filtered by type, severity and current status. Pass the `calls` path unless they are already applied."""
    stored_df = read_path(spark, alerts)
    current_df = (
        with_current_status(stored_df, read_path(spark, calls)) if calls else stored_df
    )
    return list_alerts(current_df, alert_type, severity, status, limit)


def rank_alerts_by_status(alerts: DataFrame) -> DataFrame:
    """Rank alerts newest first within each status, adding the rank (`place`) and group size (`matching`)."""
    output_cols = [
        "id",
        "alert_type",
        "severity",
        "title",
        "message",
        *ROUTE_MONTH,
        "prediction",
    ]
    return with_row_number(alerts, ["status"], _newest_first()).select(
        "status",
        "place",
        F.col("group_size").alias("matching"),
        *output_cols,
        "created_at",
        "acknowledged_at",
    )


def get_latest_active_alerts(
    alerts: DataFrame, calls: DataFrame, count: int = 5
) -> DataFrame:
    """Return the latest active alerts with no status calls per type and severity, with the group size (`matching`)."""
    group_cols = ["alert_type", "severity"]
    handled_ids_df = filter_status_calls(calls).select("id").distinct()
    active_df = alerts.filter(F.col("status") == "active").join(
        handled_ids_df, "id", "left_anti"
    )
    counts_df = active_df.groupBy(*group_cols).agg(F.count("*").alias("matching"))
    latest_df = top_per_group(active_df, group_cols, _newest_first(), count).join(
        counts_df, group_cols
    )
    return latest_df.select(
        *group_cols,
        "place",
        "matching",
        "id",
        "title",
        "message",
        *ROUTE_MONTH,
        "prediction",
        "created_at",
    )


def alert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert counts for the dashboard."""
    alerts_df = read_table(spark, data_dir, "alerts")
    calls_df = read_table(spark, data_dir, "api_calls")
    return count_alerts(with_current_status(alerts_df, calls_df))


def active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest active alerts for each combination of type and severity."""
    return get_latest_active_alerts(
        read_table(spark, data_dir, "alerts"), read_table(spark, data_dir, "api_calls")
    )


def alert_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all alerts, ranked newest first within their current status."""
    alerts_df = read_table(spark, data_dir, "alerts")
    calls_df = read_table(spark, data_dir, "api_calls")
    return rank_alerts_by_status(with_current_status(alerts_df, calls_df))
