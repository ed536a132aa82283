"""Gold ML layer: target, calendar features and lag features per route-month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.calendar import calendar_features
from airlag.functions.model_inputs import code_id, log_volume
from airlag.functions.risk import DELAY_THRESHOLD, is_delayed
from airlag.plans.features.series import with_lag_features
from airlag.plans.medallion.silver import (
    materialize_monthly_rates,
    read_silver,
    yearly_table,
)
from airlag.schema import FEATURE_VERSION, LAG_FEATURES, YEAR_MONTH
from airlag.sources.workspace import new_scratch_path


def gold_features(
    silver: DataFrame,
    without_history: str = "own_rate",
    target_threshold: float = DELAY_THRESHOLD,
) -> DataFrame:
    """Build one feature row per silver row.

    `without_history` controls how lag features are imputed in the first month of a series. `own_rate`
    avoids nulls but leaks the target; `null` and `zero` cause no leakage.
    """
    fill_values = {
        "own_rate": F.col("delay_rate"),
        "null": F.lit(None),
        "zero": F.lit(0.0),
    }
    if without_history not in fill_values:
        raise ValueError(
            f"without_history must be one of {', '.join(fill_values)}, not {without_history!r}"
        )
    return with_lag_features(silver).select(
        "carrier",
        F.col("airport").alias("origin_airport"),
        *YEAR_MONTH,
        code_id("carrier").alias("carrier_id"),
        code_id("airport").alias("airport_id"),
        "delay_rate",
        is_delayed(target_threshold).alias("is_delayed"),
        "arr_flights",
        "arr_del15",
        log_volume("arr_flights").alias("log_arr_flights"),
        *(
            F.coalesce(name, fill_values[without_history]).alias(name)
            for name in LAG_FEATURES
        ),
        *(
            feature.alias(name)
            for name, feature in calendar_features(F.col("month")).items()
        ),
        F.lit(FEATURE_VERSION).alias("feature_version"),
    )


def read_gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold feature table on the fly from the landing table in `data_dir`."""
    return gold_features(materialize_monthly_rates(read_silver(spark, data_dir)))


def gold_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the gold feature table."""
    return yearly_table(spark, new_scratch_path(spark, "gold-ml")).replace(
        read_gold_features(spark, data_dir)
    )
