"""Stream new reports through bronze and silver into both gold tables, on top of the landed history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlag.plans.ingest.messages import (
    MESSAGE_KEY,
    deduplicate_messages,
    parse_messages,
    get_rejected_messages,
)
from airlag.plans.medallion.bronze import to_bronze_schema, bronze_table
from airlag.plans.medallion.gold_bi import build_reporting_table
from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.refresh import refresh_layers
from airlag.plans.medallion.silver import (
    clean_reports,
    gold_table,
    silver_table,
    filter_valid_reports,
)
from airlag.schema import LAG_FEATURES, ROUTE_MONTH
from airlag.sources.datasets import read_path, table_path
from airlag.sources.message_log import stream_messages
from airlag.sources.tables import filter_new_rows
from airlag.sources.workspace import computed_once, new_scratch_path
from airlag.streaming.ingest import (
    to_landing_records,
    message_load_partition,
    quarantine_table,
)
from airlag.streaming.runner import start_stream

LANDED, STREAM = "landed", "stream"


def apply_messages_to_layers(messages: DataFrame, layers: str) -> None:
    """Idempotently apply a batch of messages to all medallion layers.

    A report affects the lags, trends and ranks of other routes and later months, so gold is
    rewritten from the batch's earliest year onward. Trends and ranks need a one-year lookback in
    silver; only the features' expanding means need the full history.
    """
    spark = messages.sparkSession
    bronze = bronze_table(spark, f"{layers}/bronze")
    silver = silver_table(spark, f"{layers}/silver")
    quarantine = quarantine_table(spark, f"{layers}/quarantine")
    with computed_once(deduplicate_messages(parse_messages(messages))) as parsed:
        rejected = get_rejected_messages(parsed).withColumn(
            "load", message_load_partition()
        )
        quarantine.append(
            filter_new_rows(rejected, quarantine, MESSAGE_KEY, rising="shard_offset")
        )
        reports = to_bronze_schema(to_landing_records(parsed), STREAM)
        bronze.append(
            filter_new_rows(
                reports, bronze, ["row_id", "source_file"], rising="ingestion_timestamp"
            )
        )
        first_year = filter_valid_reports(reports).agg(F.min("year")).first()[0]
        if first_year is None:
            return
        precedence = [F.col("source") == STREAM, "ingestion_timestamp", "bronze_id"]
        silver.upsert(
            clean_reports(reports).withColumn("source", F.lit(STREAM)),
            ROUTE_MONTH,
            precedence,
        )

    silver_df = silver.read()
    is_affected = F.col("year") >= first_year
    affected_years = [
        row.year
        for row in silver_df.filter(is_affected).select("year").distinct().collect()
    ]
    recent_df = silver_df.filter(F.col("year") >= first_year - 1)
    for name, rows in {
        "gold_bi": build_reporting_table(recent_df),
        "gold_ml": gold_features(silver_df),
    }.items():
        gold_table(spark, f"{layers}/{name}").replace_partitions(
            rows.filter(is_affected), affected_years
        )


def maintain_layers(
    spark: SparkSession, source: str, layers: str, interval: float | None = None
) -> StreamingQuery:
    """Start a stream that applies the message log to layers built by `refresh_layers`.

    Adds a `source` column to silver. A message always takes precedence over a landed report, and
    conflicts between messages resolve to the latest in the log, regardless of arrival order.
    """
    silver = silver_table(spark, f"{layers}/silver")
    if "source" not in silver.read().columns:
        silver.replace(silver.read().withColumn("source", F.lit(LANDED)))
    messages = stream_messages(spark, source)
    return start_stream(
        messages,
        lambda batch, _: apply_messages_to_layers(batch, layers),
        layers,
        interval,
    )


def build_gold_overview(spark: SparkSession, layers: str) -> DataFrame:
    """Join the stored layers to return each route-month's source, main KPIs, target and lag features."""
    silver, kpis, features = (
        read_path(spark, f"{layers}/{name}")
        for name in ("silver", "gold_bi", "gold_ml")
    )
    kpis = kpis.select(
        *ROUTE_MONTH,
        "total_flights",
        "delayed_flights",
        "delay_rate",
        "cancel_rate",
        "divert_rate",
    )
    features = features.withColumnRenamed("origin_airport", "airport").select(
        *ROUTE_MONTH, "is_delayed", *LAG_FEATURES
    )
    return (
        silver.select(*ROUTE_MONTH, "source")
        .join(kpis, ROUTE_MONTH)
        .join(features, ROUTE_MONTH)
    )


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from landed reports, stream the whole message log into them, and return the gold overview."""
    layers = new_scratch_path(spark, "layers")
    refresh_layers(spark, table_path(data_dir, "flights"), layers, origin=LANDED)
    maintain_layers(
        spark, table_path(data_dir, "delay_messages"), layers
    ).awaitTermination()
    return build_gold_overview(spark, layers)
