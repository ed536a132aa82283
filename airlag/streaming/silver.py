"""Incrementally upsert the message log into a silver table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airlag.functions.calendar import period
from airlag.plans.ingest.messages import accepted, parse_messages
from airlag.plans.medallion.silver import (
    DETAIL_MEASURES,
    delay_rate,
    filter_valid_reports,
)
from airlag.schema import ROUTE, ROUTE_MONTH
from airlag.sources.datasets import read_path, table_path
from airlag.sources.message_log import stream_messages
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path
from airlag.streaming.runner import start_stream

# Ordering columns for the upsert: the message that sorts highest is the latest for its route-month.
LOG_ORDER = ["sent_at", "shard", "shard_offset"]


def extract_silver_candidates(messages: DataFrame) -> DataFrame:
    """Parse the messages and return the valid reports with their log positions."""
    value_columns = [
        "carrier_name",
        "airport_name",
        "arr_flights",
        "arr_del15",
        delay_rate(),
        *DETAIL_MEASURES,
    ]
    return filter_valid_reports(accepted(parse_messages(messages))).select(
        *ROUTE_MONTH, *value_columns, *LOG_ORDER
    )


def maintain_silver(
    spark: SparkSession, source: str, target: str, interval: float | None = None
) -> StreamingQuery:
    """Upsert the latest report per route and month from the message log into a silver table.

    Rows store their log position, so a late-arriving message never overwrites a newer one. The table
    is partitioned by month and bucketed by route, and each micro-batch rewrites only the affected buckets.
    """
    table = VersionedTable(spark, target, partition_by="period", bucket_by=ROUTE)
    return start_stream(
        stream_messages(spark, source),
        lambda batch_df, _: table.upsert(
            extract_silver_candidates(batch_df).withColumn("period", period()),
            ROUTE_MONTH,
            LOG_ORDER,
        ),
        target,
        interval,
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire message log and return the resulting silver table."""
    target = new_scratch_path(spark, "streamed-silver")
    maintain_silver(
        spark, table_path(data_dir, "delay_messages"), target
    ).awaitTermination()
    return read_path(spark, target).drop("period")
