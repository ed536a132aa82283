"""Error metrics for delay-rate forecasts against the actual rates reported later."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.ranking import latest_per_key
from airlag.plans.medallion.silver import read_silver
from airlag.schema import ORIGIN_MONTH, ROUTE_MONTH
from airlag.sources.datasets import read_table


def regression_errors() -> list[Column]:
    """Return `mae`, `rmse` and `r2` aggregates for `predicted_delay_rate`, ignoring rows with a null `delay_rate`."""
    error = F.col("predicted_delay_rate") - F.col("delay_rate")
    mse = F.avg(error * error)
    has_variance = F.min("delay_rate") < F.max("delay_rate")
    return [
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.when(has_variance, 1 - F.try_divide(mse, F.var_pop("delay_rate"))).alias(
            "r2"
        ),
    ]


def errors_by_version(predictions: DataFrame, silver: DataFrame) -> DataFrame:
    """Compute error metrics per model version and year, using each version's latest forecast per route-month."""
    latest_forecasts = latest_per_key(
        predictions,
        ["model_version", *ORIGIN_MONTH],
        ["created_at", "predicted_delay_rate"],
    )
    actuals = silver.select(*ROUTE_MONTH, "delay_rate").withColumnRenamed(
        "airport", "origin_airport"
    )
    return (
        latest_forecasts.join(actuals, ORIGIN_MONTH, "left")
        .groupBy("model_version", "year")
        .agg(
            F.count("*").alias("forecasts"),
            F.count("delay_rate").alias("matched"),
            *regression_errors()
        )
    )


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored forecasts against the actuals in the silver table."""
    return errors_by_version(
        read_table(spark, data_dir, "ml_predictions"), read_silver(spark, data_dir)
    )
