"""Parse messages into typed reports, recording a rejection reason for invalid ones.

Parsing is stateless, so it works for both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import null_to_empty
from airlag.functions.payloads import decode_record, repair_array
from airlag.operators.ranking import latest_per_key
from airlag.plans.ingest.landing import report_id, cast_numeric_fields
from airlag.schema import REPORT_FIELDS, TEXT_FIELDS
from airlag.sources.datasets import read_table

MESSAGE_KEY = ["shard", "shard_offset"]
ENVELOPE = [*MESSAGE_KEY, "sent_at"]
PAYLOAD_FIELDS = ["id", *REPORT_FIELDS]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed report, without deduplicating. Rejected rows get a `reason` and keep their `payload`."""
    # Wrapping the decode in a generator evaluates it only once, regardless of downstream filters.
    decoded = messages.select(
        *ENVELOPE, "payload", F.inline(F.array(decode_record("payload")))
    )
    typed = cast_numeric_fields(
        decoded.withColumns({name: null_to_empty(name) for name in TEXT_FIELDS})
    )
    reason = F.coalesce("reason", F.when(F.col("infinite"), "infinite_number"))
    return typed.select(
        *ENVELOPE,
        F.coalesce("id", report_id()).alias("id"),
        *REPORT_FIELDS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("payload")).alias("payload"),
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate redelivered messages, keeping the latest per shard and offset."""
    return latest_per_key(messages, MESSAGE_KEY, ["sent_at"])


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).select(*ENVELOPE, *PAYLOAD_FIELDS)


def get_rejected_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select(
        *ENVELOPE, "reason", F.octet_length("payload").alias("payload_bytes"), "payload"
    )


def recover_malformed_fields(messages: DataFrame) -> DataFrame:
    """Return one row per malformed message and field name, keeping the last value of a repeated field."""
    is_array_payload = F.btrim(
        F.col("payload").cast("string"), F.lit(" \t\r\n")
    ).startswith("[")
    fields = F.explode(repair_array("payload")).alias("field_name", "field_value")
    return deduplicate_messages(messages.filter(is_array_payload)).select(
        *MESSAGE_KEY, fields
    )


def array_message_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recoverable fields from messages with malformed array payloads."""
    return recover_malformed_fields(read_table(spark, data_dir, "delay_messages"))
