"""Merge the landing table, history files and message log into one monthly history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import null_to_zero
from airlag.plans.ingest.history import coerce_history
from airlag.plans.ingest.messages import accepted, deduplicate_messages, parse_messages
from airlag.plans.medallion.silver import delay_rate, filter_valid_reports, yearly_table
from airlag.schema import ROUTE_MONTH, YEAR_MONTH
from airlag.sources.datasets import read_table
from airlag.sources.workspace import new_scratch_path


def combine_sources(
    landing: DataFrame, history: DataFrame, stream: DataFrame
) -> DataFrame:
    """Return one row per route-month from the highest-priority `source`, with the number of candidate `versions`.

    The stream takes precedence over history files, which take precedence over the landing table. Within a
    source the latest report is kept; history files have no timestamps, so the one with the most arrivals is kept.
    """
    sources = {
        "landed": (landing, [F.unix_micros("ingestion_timestamp"), "row_id"]),
        "history": (history, ["arr_flights", "arr_del15"]),
        "stream": (stream, [F.unix_micros("sent_at"), "shard", "shard_offset"]),
    }
    candidates = (
        filter_valid_reports(reports).select(
            *ROUTE_MONTH,
            F.struct(
                F.array(F.lit(priority), *order_by).alias("precedence"),
                F.lit(source).alias("source"),
                "arr_flights",
                null_to_zero("arr_del15").alias("arr_del15"),
            ).alias("report"),
        )
        for priority, (source, (reports, order_by)) in enumerate(sources.items())
    )
    return (
        reduce(DataFrame.unionByName, candidates)
        .groupBy("airport", "carrier", *YEAR_MONTH)
        .agg(F.max("report").alias("winner"), F.count("*").alias("versions"))
        .select(*ROUTE_MONTH, "winner.*", "versions")
        .select(
            *ROUTE_MONTH, "source", "arr_flights", "arr_del15", delay_rate(), "versions"
        )
    )


def history_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all three report sources and write the result as one table."""
    combined = combine_sources(
        read_table(spark, data_dir, "flights"),
        coerce_history(read_table(spark, data_dir, "history_csv")),
        deduplicate_messages(
            accepted(parse_messages(read_table(spark, data_dir, "delay_messages")))
        ),
    )
    return yearly_table(spark, new_scratch_path(spark, "combined-history")).replace(
        combined
    )
