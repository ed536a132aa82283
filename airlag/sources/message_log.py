"""Streaming source for the delay report message log. Each message is identified by its shard and offset."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.sources.datasets import batch_bytes, stream_path

MESSAGE_SCHEMA = "shard int, shard_offset bigint, message_key string, payload binary, sent_at timestamp"
_TYPICAL_MESSAGE_BYTES = 1024


def kafka_options(url: str) -> dict[str, str]:
    """Build reader options for `kafka://host:port[,host:port]/topic`, starting at the earliest offset."""
    parts = urlsplit(url)
    return {
        "kafka.bootstrap.servers": parts.netloc,
        "subscribe": parts.path.strip("/"),
        "startingOffsets": "earliest",
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").alias("shard"),
        F.col("offset").alias("shard_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("sent_at"),
    )


def stream_messages(spark: SparkSession, source: str) -> DataFrame:
    """Stream the log from a Kafka topic (requires Spark's Kafka connector) or from Parquet files."""
    if source.startswith("kafka://"):
        batch_size = max(batch_bytes(spark) // _TYPICAL_MESSAGE_BYTES, 1)
        reader = spark.readStream.format("kafka").options(
            **kafka_options(source), maxOffsetsPerTrigger=batch_size
        )
        return from_kafka_records(reader.load())
    return stream_path(spark, source, MESSAGE_SCHEMA)
