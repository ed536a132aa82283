"""Per-route lags and rolling means of the delay rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.plans.features.series import (
    lag,
    build_window_columns,
    prior_mean,
    rolling_mean,
    route_window,
    mean_flight_volume,
)
from airlag.plans.medallion.silver import read_silver
from airlag.schema import ROUTE, ROUTE_MONTH
from airlag.sources.datasets import read_table

ROLLING_FEATURES = {
    "lag_1": lag(1),
    "lag_2": lag(2),
    "lag_3": lag(3),
    "rolling_3_mean": rolling_mean(3),
    "rolling_6_mean": rolling_mean(6),
    "expanding_mean": rolling_mean(),
    "prior_3_mean": prior_mean(3),
    "prior_6_mean": prior_mean(6),
}
# Default monthly arrivals for a route with no history.
UNSEEN_ROUTE_FLIGHTS = 100


def compute_rolling_features(silver: DataFrame) -> DataFrame:
    """Compute lags and means per route-month. Only the lags and `prior_` means are free of target leakage."""
    return silver.select(*ROUTE_MONTH, "delay_rate").withColumns(
        build_window_columns(ROLLING_FEATURES, route_window())
    )


def compute_latest_route_features(
    silver: DataFrame, requested_routes: DataFrame
) -> DataFrame:
    """Compute each route's lags and means for the month after its latest record.

    Covers every route in `silver`. Routes found only in `requested_routes` get zeros and a default volume.
    """
    recency_rank = F.col("age")
    rate = F.col("delay_rate")
    recency_window = route_window().orderBy(F.desc("year"), F.desc("month"))
    route_features = (
        silver.withColumn("age", F.row_number().over(recency_window))
        .groupBy(*ROUTE)
        .agg(
            F.max(recency_rank).alias("history_months"),
            *(
                F.max(F.when(recency_rank == months, rate)).alias(f"lag_{months}")
                for months in (1, 2, 3)
            ),
            *(
                F.avg(F.when(recency_rank <= months, rate)).alias(
                    f"rolling_{months}_mean"
                )
                for months in (3, 6)
            ),
            F.avg(rate).alias("expanding_mean"),
            mean_flight_volume().alias("arr_flights"),
        )
    )
    requested_keys = requested_routes.select(*ROUTE).dropna().distinct()
    return (
        route_features.join(requested_keys, ROUTE, "full")
        .fillna({"arr_flights": UNSEEN_ROUTE_FLIGHTS})
        .fillna(0)
    )


def route_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three lags and the rolling and expanding means of every route's delay rate."""
    return compute_rolling_features(read_silver(spark, data_dir))


def next_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next-month features for every route in the silver table or the prediction requests."""
    return compute_latest_route_features(
        read_silver(spark, data_dir), read_table(spark, data_dir, "prediction_requests")
    )
