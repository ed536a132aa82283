"""Message log traffic metrics. All deliveries are counted, including duplicate and malformed messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.calendar import utc_date, whole_seconds_between
from airlag.functions.coercion import null_to_zero
from airlag.sources.datasets import stream_table
from airlag.streaming.runner import LiveView

RECENT_MINUTES = 60
_RANGES_PER_PARTITION = 1024


def _count_by_minute(messages: DataFrame) -> DataFrame:
    minutes = messages.groupBy(F.window("sent_at", "1 minute")).agg(
        F.count("*").alias("messages")
    )
    return minutes.select(
        F.col("window.start").alias("minute_start"),
        "messages",
        utc_date("window.start").alias("day"),
    )


def _summarize_last_hour(minutes: DataFrame) -> DataFrame:
    """Return message counts for each complete minute of the last hour, omitting minutes before traffic began.

    The latest 61 non-empty minutes are enough to cover that hour and to detect any earlier traffic.
    """
    latest_minutes = minutes.orderBy(F.desc("minute_start")).limit(RECENT_MINUTES + 1)
    hour_summary = latest_minutes.agg(
        F.min("minute_start").alias("earliest"),
        F.max("minute_start").alias("running"),
        F.map_from_entries(F.collect_list(F.struct("minute_start", "messages"))).alias(
            "counts"
        ),
    )
    current_minute_epoch = F.unix_seconds("running")
    minute_start = F.timestamp_seconds(current_minute_epoch - 60 * F.col("minutes_ago"))
    last_complete_minute = F.timestamp_seconds(current_minute_epoch - 60)
    return (
        hour_summary.withColumn(
            "minutes_ago", F.explode(F.sequence(F.lit(1), F.lit(RECENT_MINUTES)))
        )
        .filter(minute_start >= F.col("earliest"))
        .select(
            minute_start.alias("minute_start"),
            "minutes_ago",
            null_to_zero(F.try_element_at("counts", minute_start)).alias("messages"),
            null_to_zero(F.try_element_at("counts", last_complete_minute)).alias(
                "current_rate"
            ),
        )
    )


def _aggregate_by_offset_range(messages: DataFrame) -> DataFrame:
    """Aggregate messages by shard and range of 32,768 offsets.

    A bitmap per range gives an exact distinct count using one bit of state per offset.
    """
    ranges = messages.groupBy(
        "shard", F.bitmap_bucket_number("shard_offset").alias("offset_range")
    ).agg(
        F.count("*").alias("messages"),
        F.bitmap_count(
            F.bitmap_construct_agg(F.bitmap_bit_position("shard_offset"))
        ).alias("distinct_messages"),
        F.min("sent_at").alias("first_at"),
        F.max("sent_at").alias("last_at"),
    )
    return ranges.withColumn(
        "stretch", F.floor(F.col("offset_range") / _RANGES_PER_PARTITION)
    )


def _compute_health_metrics(ranges: DataFrame) -> DataFrame:
    """Compute per-shard and overall metrics. Ages are relative to the latest event time in the log."""
    totals_by_scope = (
        ranges.withColumn(
            "scope", F.explode(F.array(F.col("shard").cast("string"), F.lit("all")))
        )
        .groupBy("scope")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(F.col("messages") - F.col("distinct_messages")).alias("redelivered"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    # The unpartitioned window is safe: it holds only one row per shard, plus the overall total.
    latest_event_time = F.max("last_at").over(Window.partitionBy())
    age_columns = {"uptime_seconds": "first_at", "last_age_seconds": "last_at"}
    return totals_by_scope.withColumns(
        {
            name: whole_seconds_between(start_column, latest_event_time)
            for name, start_column in age_columns.items()
        }
    )


THROUGHPUT = LiveView(_count_by_minute, keys=["minute_start"], partition_by="day")
LAST_HOUR = LiveView(
    _count_by_minute, _summarize_last_hour, keys=["minute_start"], partition_by="day"
)
HEALTH = LiveView(
    _aggregate_by_offset_range,
    _compute_health_metrics,
    keys=["shard", "offset_range"],
    partition_by="stretch",
)


def stream_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per minute of event time (`sent_at`)."""
    return THROUGHPUT.drain(stream_table(spark, data_dir, "delay_messages")).drop("day")


def stream_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts for the last 60 complete minutes, with gaps zero-filled, and the current rate."""
    return LAST_HOUR.drain(stream_table(spark, data_dir, "delay_messages"))


def stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message totals, redeliveries, uptime and the age of the last message, per shard and overall."""
    return HEALTH.drain(stream_table(spark, data_dir, "delay_messages"))
