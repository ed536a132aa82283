"""Ingest the message log, writing valid reports to the landing table and rejected messages to quarantine."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlag.functions.calendar import utc_date
from airlag.plans.ingest.landing import to_landing_schema, landing_table
from airlag.plans.ingest.messages import (
    ENVELOPE,
    MESSAGE_KEY,
    PAYLOAD_FIELDS,
    accepted,
    deduplicate_messages,
    parse_messages,
    get_rejected_messages,
)
from airlag.sources.datasets import table_path
from airlag.sources.message_log import stream_messages
from airlag.sources.tables import AppendTable, filter_new_rows
from airlag.sources.workspace import computed_once, new_scratch_path
from airlag.streaming.runner import start_stream

# Number of low bits that hold the offset in a landed message's row ID. The high bits hold the shard.
_OFFSET_BITS = 48
_QUARANTINE_SCHEMA = """
    shard int, shard_offset bigint, sent_at timestamp, reason string, payload_bytes int, payload binary, load string
"""


def quarantine_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected messages with their reason and raw payload, with one `load` partition per day."""
    return AppendTable(spark, path, _QUARANTINE_SCHEMA, partition_by="load")


def message_load_partition() -> Column:
    """Derive a message's `load` partition value from the UTC date it was sent."""
    return F.concat(F.lit("messages-"), utc_date("sent_at").cast("string"))


def to_landing_records(parsed: DataFrame) -> DataFrame:
    """Convert accepted messages to the landing schema, with timestamps and row IDs that follow log order."""
    row_id = F.shiftleft(F.col("shard").cast("bigint"), _OFFSET_BITS) + F.col(
        "shard_offset"
    )
    return to_landing_schema(accepted(parsed), row_id, landed_at=F.col("sent_at"))


def store_messages(
    messages: DataFrame, landing: AppendTable, quarantine: AppendTable
) -> None:
    """Append each message to the landing or quarantine table, skipping those already stored.

    Messages are deduplicated against the target tables, so redeliveries and replayed batches are
    dropped however late they arrive, without any streaming state.
    """
    with computed_once(deduplicate_messages(parse_messages(messages))) as parsed:
        for table, rows in (
            (landing, to_landing_records(parsed)),
            (quarantine, get_rejected_messages(parsed)),
        ):
            with_partition = rows.withColumn("load", message_load_partition())
            table.append(
                filter_new_rows(
                    with_partition, table, MESSAGE_KEY, rising="shard_offset"
                )
            )


def ingest_messages(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    interval: float | None = None,
) -> StreamingQuery:
    """Stream the message log from its earliest offset into the landing and quarantine tables."""
    tables = landing_table(spark, target), quarantine_table(spark, quarantine)
    messages = stream_messages(spark, source)
    return start_stream(
        messages, lambda batch, _: store_messages(batch, *tables), target, interval
    )


def _ingest_available_messages(
    spark: SparkSession, data_dir: str
) -> tuple[AppendTable, AppendTable]:
    landing = new_scratch_path(spark, "landing")
    quarantine = new_scratch_path(spark, "quarantine")
    ingest_messages(
        spark, table_path(data_dir, "delay_messages"), landing, quarantine
    ).awaitTermination()
    return landing_table(spark, landing), quarantine_table(spark, quarantine)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole message log and return the landed reports."""
    landing, _ = _ingest_available_messages(spark, data_dir)
    return landing.read().select(*ENVELOPE, *PAYLOAD_FIELDS)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole message log and return the quarantined messages with their rejection reasons."""
    _, quarantine = _ingest_available_messages(spark, data_dir)
    return quarantine.read().select(*ENVELOPE, "reason", "payload_bytes")
