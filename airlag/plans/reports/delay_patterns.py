"""Delay rate statistics by year, season and carrier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.risk import DELAY_THRESHOLD, is_delayed
from airlag.operators.histogram import histogram
from airlag.operators.projection import stack_variants
from airlag.operators.quantiles import QUARTILES, quartiles, value_ranks
from airlag.operators.ranking import top_per_group
from airlag.plans.medallion.silver import read_silver

# Maximum whisker length in interquartile ranges. The tolerance prevents false outliers due to rounding error.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-12


def rates_by_year(silver: DataFrame) -> DataFrame:
    return silver.groupBy("year").agg(
        F.count("*").alias("records"),
        F.avg("delay_rate").alias("mean_delay_rate"),
        F.avg(is_delayed()).alias("delayed_share"),
    )


def rates_by_month(silver: DataFrame) -> DataFrame:
    """Compute the mean delay rate and exact box plot statistics for each calendar month."""
    ranks_df = value_ranks(silver, ["month"], "delay_rate")
    monthly_quartiles_df = ranks_df.groupBy("month").agg(*quartiles("delay_rate"))

    rate = F.col("delay_rate")
    row_count = F.col("rows")
    fence_offset = (
        WHISKER_IQR_MULTIPLIER * (F.col("q75") - F.col("q25")) + FENCE_TOLERANCE
    )
    is_inlier = rate.between(F.col("q25") - fence_offset, F.col("q75") + fence_offset)
    mean_rate = F.sum(rate * row_count) / F.sum(row_count)
    return (
        ranks_df.join(F.broadcast(monthly_quartiles_df), "month")
        .groupBy("month")
        .agg(
            F.sum(row_count).alias("records"),
            mean_rate.alias("mean_delay_rate"),
            (mean_rate >= DELAY_THRESHOLD).alias("high_delay"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(F.when(is_inlier, rate)).alias("whisker_low"),
            F.max(F.when(is_inlier, rate)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(row_count)).alias("outliers"),
        )
    )


def get_best_and_worst_carriers(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the carriers with the lowest and highest mean delay rates."""
    # Round so that floating-point summation order doesn't break ties between equal means.
    rounded_mean = F.round("mean_delay_rate", 12)
    stacked_df = (
        silver.groupBy("carrier")
        .agg(
            F.avg("delay_rate").alias("mean_delay_rate"),
            F.sum("arr_flights").alias("total_flights"),
        )
        .select(
            "*",
            stack_variants(
                "side",
                {
                    "best": {"standing": rounded_mean},
                    "worst": {"standing": -rounded_mean},
                },
            ),
        )
    )
    ranked_df = top_per_group(stacked_df, ["side"], ["standing", "carrier"], count)
    return ranked_df.select(
        "side", "place", "carrier", "mean_delay_rate", "total_flights"
    )


def compute_rate_histogram(silver: DataFrame, bins: int = 50) -> DataFrame:
    """Bin route-months by delay rate, capping the rate at 1 so that invalid records don't inflate the range."""
    capped_df = silver.withColumn("capped_rate", F.least("delay_rate", F.lit(1.0)))
    return histogram(
        capped_df,
        [],
        "capped_rate",
        bins,
        {"records": F.lit(1), "delayed_records": is_delayed()},
    )


def yearly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean delay rate and the share of heavily delayed route-months per year."""
    return rates_by_year(read_silver(spark, data_dir))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay rate statistics by calendar month across all years."""
    return rates_by_month(read_silver(spark, data_dir))


def carrier_best_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best and ten worst carriers by mean delay rate."""
    return get_best_and_worst_carriers(read_silver(spark, data_dir))


def delay_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of monthly delay rates with 50 equal-width bins."""
    return compute_rate_histogram(read_silver(spark, data_dir))
