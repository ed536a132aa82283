"""Gold reporting layer: rates, delay cause shares, trends and ranks per route-month."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.arithmetic import clamp, safe_divide, total
from airlag.functions.calendar import period
from airlag.operators.lookup import join_lookup
from airlag.plans.medallion.silver import (
    materialize_monthly_rates,
    read_silver,
    write_silver,
    yearly_table,
)
from airlag.schema import CAUSES, ROUTE, ROUTE_MONTH, TEXT_FIELDS, YEAR_MONTH
from airlag.sources.datasets import read_path
from airlag.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

_TIMESTAMP_COLUMNS = ["created_at", "updated_at"]
_NUM_RATE_BUCKETS = 256


def _kpi_columns() -> list[str | Column]:
    return [
        *TEXT_FIELDS,
        *YEAR_MONTH,
        F.col("arr_flights").alias("total_flights"),
        F.col("arr_del15").alias("delayed_flights"),
        "delay_rate",
        (1 - F.col("delay_rate")).alias("on_time_rate"),
        *(
            safe_divide(f"{cause}_ct", "arr_del15").alias(f"{cause}_delay_pct")
            for cause in CAUSES
        ),
        F.col("arr_cancelled").alias("cancelled_flights"),
        F.col("arr_diverted").alias("diverted_flights"),
        safe_divide("arr_cancelled", "arr_flights").alias("cancel_rate"),
        safe_divide("arr_diverted", "arr_flights").alias("divert_rate"),
    ]


def compute_route_kpis(silver: DataFrame) -> DataFrame:
    """Compute flight volumes, rates and the fraction of delayed arrivals attributed to each cause."""
    return silver.select(*_kpi_columns())


def _change_since(measure: str, lag_months: int) -> Column:
    """Return the change from exactly `lag_months` months earlier, or null if the route has no row for that month."""
    lag_window = (
        Window.partitionBy(*ROUTE)
        .orderBy("period")
        .rangeBetween(-lag_months, -lag_months)
    )
    return F.col(measure) - F.max(measure).over(lag_window)


def _trend_columns() -> list[Column]:
    return [
        F.col("arr_delay").alias("total_delay_minutes"),
        safe_divide("arr_delay", "arr_flights").alias("avg_delay_per_flight"),
        safe_divide("arr_delay", "arr_del15").alias("avg_delay_per_delayed"),
        _change_since("delay_rate", 1).alias("delay_rate_mom_change"),
        _change_since("arr_flights", 1).alias("flights_mom_change"),
        _change_since("delay_rate", 12).alias("delay_rate_yoy_change"),
        _change_since("arr_flights", 12).alias("flights_yoy_change"),
    ]


def compute_route_trends(silver: DataFrame) -> DataFrame:
    """Compute delay minutes, plus month-over-month and year-over-year changes."""
    return silver.withColumn("period", period()).select(*ROUTE_MONTH, *_trend_columns())


def compute_monthly_ranks(silver: DataFrame) -> DataFrame:
    """Compute the monthly delay `rate` and `rank` of each carrier and airport; rank 1 is the lowest rate.

    Rates are ranked within buckets and offset by the row count of lower buckets, so each month is ranked in parallel.
    """
    group_keys = ["kind", *YEAR_MONTH]
    rates = materialize(
        silver.unpivot([*YEAR_MONTH, "arr_flights", "arr_del15"], ROUTE, "kind", "code")
        .groupBy(*group_keys, "code")
        .agg(safe_divide(F.sum("arr_del15"), F.sum("arr_flights")).alias("rate"))
    )
    bucketed = rates.withColumn(
        "band", F.floor(clamp(F.col("rate"), 0.0, 1.0) * _NUM_RATE_BUCKETS)
    )
    bucket_keys = [*group_keys, "band"]
    rank_offset = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("band")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, rank_offset.alias("ahead"))
    )
    bucket_ranks = bucketed.withColumn(
        "place", F.rank().over(Window.partitionBy(*bucket_keys).orderBy("rate"))
    )
    ranked = join_lookup(bucket_ranks, bucket_offsets, bucket_keys, spread_by="code")
    return ranked.select(
        *group_keys,
        "code",
        "rate",
        (F.col("ahead") + F.col("place")).cast("int").alias("rank"),
    )


def _with_ranks(df: DataFrame, ranks: DataFrame) -> DataFrame:
    def select_ranks(kind: str) -> DataFrame:
        kind_ranks = ranks.filter(F.col("kind") == kind).select(
            "code", *YEAR_MONTH, "rate", "rank"
        )
        return kind_ranks.toDF(
            kind, *YEAR_MONTH, f"{kind}_delay_rate", f"{kind}_rank_by_delay"
        )

    # The carrier join key is skewed: one carrier may serve nearly every airport, whereas an airport has few carriers.
    df = join_lookup(
        df, select_ranks("carrier"), ["carrier", *YEAR_MONTH], spread_by="airport"
    )
    # Joining on airport alone keeps each route in one partition, so the trend windows need no extra shuffle.
    metric_columns = ["airport_delay_rate", "airport_rank_by_delay"]
    monthly_maps = (
        F.map_from_entries(F.collect_list(F.struct(period(), name))).alias(name)
        for name in metric_columns
    )
    airport_metrics = (
        select_ranks("airport")
        .dropna(subset=YEAR_MONTH)
        .repartition("airport")
        .groupBy("airport")
        .agg(*monthly_maps)
    )
    return df.join(airport_metrics, "airport", "left").withColumns(
        {name: F.col(name)[period()] for name in metric_columns}
    )


def compute_route_ranks(silver: DataFrame) -> DataFrame:
    """Return each route-month with the monthly delay rate and rank of its carrier and airport."""
    metric_columns = (
        f"{kind}_{metric}"
        for kind in ROUTE
        for metric in ("delay_rate", "rank_by_delay")
    )
    return _with_ranks(
        silver.select(*ROUTE_MONTH), compute_monthly_ranks(silver)
    ).select(*ROUTE_MONTH, *metric_columns)


def build_reporting_table(silver: DataFrame) -> DataFrame:
    """Build the full reporting table: KPIs, delay minutes, trends, ranks and write timestamps."""
    ranked = _with_ranks(silver, compute_monthly_ranks(silver)).withColumn(
        "period", period()
    )
    timestamps = (F.current_timestamp().alias(name) for name in _TIMESTAMP_COLUMNS)
    return ranked.select(
        *_kpi_columns(),
        *_trend_columns(),
        *(f"{kind}_rank_by_delay" for kind in ROUTE),
        *timestamps,
    )


def publish_reporting_table(spark: SparkSession, source: str, target: str) -> dict:
    """Rebuild the gold reporting table from a stored silver table, and return summary statistics."""
    profile = (
        yearly_table(spark, target)
        .replace(build_reporting_table(read_path(spark, source)))
        .agg(
            F.count("*").alias("rows"),
            F.avg("delay_rate").alias("avg_delay_rate"),
            F.max("delay_rate").alias("max_delay_rate"),
            total("total_flights").alias("total_flights"),
        )
    )
    stats = profile.first().asDict()
    log.info("published %s: %s", target, stats)
    return stats


def gold_bi_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the BI reporting table and read it back without its timestamp columns."""
    target = new_scratch_path(spark, "gold-bi")
    publish_reporting_table(spark, write_silver(spark, data_dir).path, target)
    return read_path(spark, target).drop(*_TIMESTAMP_COLUMNS)


def gold_bi_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the volumes, rates and delay cause shares per route-month."""
    return yearly_table(spark, new_scratch_path(spark, "gold-bi")).replace(
        compute_route_kpis(read_silver(spark, data_dir))
    )


def gold_bi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay minutes, plus month-over-month and year-over-year changes, per route-month."""
    return compute_route_trends(read_silver(spark, data_dir))


def gold_bi_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly delay rates and ranks of each route's carrier and airport."""
    return compute_route_ranks(materialize_monthly_rates(read_silver(spark, data_dir)))
