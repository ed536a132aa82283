"""Airport delay metrics enriched with location data for the map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import safe_divide
from airlag.plans.ingest.airports import COORDINATES, accepted_airports
from airlag.plans.medallion.silver import read_silver
from airlag.sources.datasets import read_table


def with_airport_location(df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Left join city, state and coordinates on `airport`, flagging matched rows as `located`.

    The airport table may contain duplicate codes, so it is deduplicated first to avoid join fan-out.
    """
    locations_df = airports_df.groupBy(F.col("airport_code").alias("airport")).agg(
        F.min(F.struct(*COORDINATES, "city", "state")).alias("position")
    )
    return df.join(locations_df, "airport", "left").select(
        *df.columns,
        F.col("position").isNotNull().alias("located"),
        *(f"position.{name}" for name in ["city", "state", *COORDINATES]),
    )


def compute_yearly_airport_totals(silver_df: DataFrame) -> DataFrame:
    return (
        silver_df.groupBy("airport", "year")
        .agg(
            F.sum("arr_flights").alias("total_flights"),
            F.sum("arr_del15").alias("delayed_flights"),
        )
        .withColumn("delay_rate", safe_divide("delayed_flights", "total_flights"))
    )


def airport_delay_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's yearly arrivals and delay rate, with its location."""
    airports_df = accepted_airports(read_table(spark, data_dir, "airports_csv"))
    return with_airport_location(
        compute_yearly_airport_totals(read_silver(spark, data_dir)), airports_df
    )
