"""Refresh every layer from the landing table, and profile the output tables."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import total
from airlag.functions.risk import is_delayed
from airlag.plans.medallion.bronze import BronzeSyncResult, bronze_table, sync_bronze
from airlag.plans.medallion.gold_bi import build_reporting_table
from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.silver import clean_reports, gold_table, silver_table
from airlag.sources.datasets import read_path, table_path
from airlag.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed layers by name, and the number of bronze rows excluded from silver."""

    layers: dict[str, DataFrame]
    sync: BronzeSyncResult
    rejected_rows: int
    rejected_share: float


def refresh_layers(
    spark: SparkSession,
    source: str,
    target: str,
    silver_only: bool = False,
    origin: str | None = None,
) -> RefreshResult:
    """Rebuild bronze, silver and both gold tables under `target`, each from its stored upstream layer.

    Each table is replaced atomically, so a failed run can be recovered by rerunning it.
    If given, `origin` populates silver's `source` column, so a streaming job need not rewrite silver to add it.
    """
    landing = read_path(spark, source)
    bronze = bronze_table(spark, f"{target}/bronze")
    sync_result = sync_bronze(landing, bronze, source)
    layers = {"bronze": bronze.read() if bronze.exists() else landing.limit(0)}
    cleaned = clean_reports(layers["bronze"]).withColumns(
        {"source": F.lit(origin)} if origin else {}
    )
    silver = layers["silver"] = silver_table(spark, f"{target}/silver").replace(cleaned)

    rejected_count = sync_result.rows_after - silver.count()
    rejected_share = rejected_count / max(sync_result.rows_after, 1)
    log.info(
        "%d of %d bronze rows (%.1f%%) were rejected or superseded",
        rejected_count,
        sync_result.rows_after,
        100 * rejected_share,
    )

    if not silver_only:
        layers["gold_bi"] = gold_table(spark, f"{target}/gold_bi").replace(
            build_reporting_table(silver)
        )
        layers["gold_ml"] = gold_table(spark, f"{target}/gold_ml").replace(
            gold_features(silver)
        )
    return RefreshResult(layers, sync_result, rejected_count, rejected_share)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename a layer's airport and arrival count columns to match the report schema."""
    return df.withColumnsRenamed(
        {"origin_airport": "airport", "total_flights": "arr_flights"}
    )


def coverage_aggs() -> list[Column]:
    """Return aggregate expressions for row count, year range and distinct carrier and airport counts."""
    return [
        F.count("*").alias("row_count"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.count_distinct("carrier").alias("carriers"),
        F.count_distinct("airport").alias("airports"),
    ]


def union_profiles(profiles: list[DataFrame]) -> DataFrame:
    """Union single-row profiles by column name, filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), profiles
    )


def profile_layer(name: str, df: DataFrame) -> DataFrame:
    aggs = [
        F.lit(name).alias("layer"),
        *coverage_aggs(),
        total("arr_flights").alias("total_flights"),
    ]
    if "delay_rate" in df.columns:
        # Decimal sums are order-independent, so layers with the same rows get exactly the same mean.
        exact_sum = F.sum(F.col("delay_rate").cast("decimal(38,20)")).cast("double")
        aggs += [
            F.try_divide(exact_sum, F.count("*")).alias("avg_delay_rate"),
            F.max("delay_rate").alias("max_delay_rate"),
            total(is_delayed()).alias("delayed_rows"),
        ]
    return normalize_column_names(df).agg(*aggs)


def refresh(
    spark: SparkSession, source: str, target: str, silver_only: bool = False
) -> DataFrame:
    """Rebuild bronze, silver and gold from the landing table, and profile each layer."""
    layers = refresh_layers(spark, source, target, silver_only).layers
    return union_profiles([profile_layer(name, df) for name, df in layers.items()])


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four layers from scratch and return one profile row per layer."""
    return refresh(
        spark, table_path(data_dir, "flights"), new_scratch_path(spark, "layers")
    )
