"""Apply a stream of acknowledge and resolve API calls to the alerts table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlag.plans.reports.operator_alerts import (
    ACKNOWLEDGE,
    RESOLVE,
    first_call_time,
    latest_call,
    status_after_call,
    filter_status_calls,
)
from airlag.sources.datasets import read_path, stream_path, table_path
from airlag.sources.tables import AppendTable, VersionedTable, filter_new_rows
from airlag.sources.workspace import new_scratch_path
from airlag.streaming.runner import start_stream

_CALL_TYPE = "struct<called_at: timestamp, call_id: bigint, call_type: string>"
_LEDGER_SCHEMA = (
    "call_id bigint, call_type string, id string, called_at timestamp, batch bigint"
)


def _initialize_alert_state(alerts: DataFrame) -> DataFrame:
    """Add the state columns. Pre-existing acknowledgement times are stored separately so calls can't change them."""
    return alerts.withColumns(
        {
            "acknowledged_before": F.col("acknowledged_at"),
            "resolved_at": F.lit(None).cast("timestamp"),
            "calls": F.lit(0).cast("bigint"),
            "last_call": F.lit(None).cast(_CALL_TYPE),
            "last_batch": F.lit(-1).cast("bigint"),
        }
    )


def _get_new_calls(batch: DataFrame, batch_id: int, ledger: AppendTable) -> DataFrame:
    """Return the calls first seen in this batch, recording them in the ledger so a replay returns the same rows."""
    if not ledger.has_partition(batch_id):
        new_calls = filter_new_rows(
            filter_status_calls(batch).distinct(), ledger, ["call_id"], rising="call_id"
        )
        ledger.add_partition(new_calls, batch_id)
    return ledger.read_partitions([batch_id])


def apply_calls(calls: DataFrame, batch_id: int, table: VersionedTable) -> None:
    """Merge a micro-batch's new calls into the alerts table, reading and rewriting only the affected buckets.

    Timestamps are merged with min and max, so arrival order doesn't matter. Only the call count
    could be double-counted on replay, which the `last_batch` check prevents.
    """
    changes = calls.groupBy("id").agg(
        latest_call().alias("new_call"),
        first_call_time(ACKNOWLEDGE).alias("new_acknowledged"),
        first_call_time(RESOLVE).alias("new_resolved"),
        F.count("*").alias("new_calls"),
    )
    buckets = table.partitions_of(calls)
    existing = table.read_partitions(buckets)

    last_call = F.greatest("last_call", "new_call")
    has_uncounted_calls = F.col("new_calls").isNotNull() & (
        F.col("last_batch") < batch_id
    )
    updated = existing.join(changes, "id", "left").withColumns(
        {
            "status": status_after_call(last_call),
            "acknowledged_at": F.coalesce(
                "acknowledged_before", F.least("acknowledged_at", "new_acknowledged")
            ),
            "resolved_at": F.least("resolved_at", "new_resolved"),
            "calls": F.col("calls")
            + F.when(has_uncounted_calls, F.col("new_calls")).otherwise(0),
            "last_call": last_call,
            "last_batch": F.when(has_uncounted_calls, batch_id).otherwise(
                F.col("last_batch")
            ),
        }
    )
    table.replace_partitions(updated.select(*existing.columns), buckets)


def maintain_alerts(
    spark: SparkSession,
    source: str,
    alerts: str,
    target: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Start a stream that applies calls to the `target` table, initializing it from `alerts` if it doesn't exist."""
    table = VersionedTable(spark, target, bucket_by=["id"])
    if not table.exists():
        table.replace(_initialize_alert_state(read_path(spark, alerts)))
    ledger = AppendTable(spark, f"{target}/calls", _LEDGER_SCHEMA, partition_by="batch")
    return start_stream(
        stream_path(spark, source),
        lambda batch, batch_id: apply_calls(
            _get_new_calls(batch, batch_id, ledger), batch_id, table
        ),
        target,
        interval,
    )


def alert_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all available calls and return each alert's status and timestamps."""
    target = new_scratch_path(spark, "alerts")
    maintain_alerts(
        spark, table_path(data_dir, "api_calls"), table_path(data_dir, "alerts"), target
    ).awaitTermination()
    return read_path(spark, target).select(
        "id",
        "alert_type",
        "severity",
        "status",
        "created_at",
        "acknowledged_at",
        "resolved_at",
        "calls",
    )
