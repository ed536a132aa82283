"""Row-level adjustments that reconcile delay minutes and project flight counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import (
    round_half_up,
    safe_divide,
    row_sum,
    reconcile_rounded_parts,
)
from airlag.schema import CAUSE_MINUTES
from airlag.sources.datasets import read_table

# Typical share of delay minutes per cause, used when a record has no cause breakdown.
DEFAULT_CAUSE_SHARES = {
    "carrier_delay": 0.30,
    "weather_delay": 0.06,
    "nas_delay": 0.26,
    "security_delay": 0.002,
    "late_aircraft_delay": 0.378,
}
# Maps each projected column to (source count column, rate multiplier, maximum rate).
CALIBRATION = {
    "projected_delayed": ("arr_del15", 1.085, 0.95),
    "projected_cancelled": ("arr_cancelled", 1.0, 0.20),
    "projected_diverted": ("arr_diverted", 1.19, 0.05),
}
# Fallback minutes per delayed arrival, used when a record provides none.
DEFAULT_MINUTES_PER_DELAY = 55.0


def apportion_minutes(flights_df: DataFrame) -> DataFrame:
    """Scale the minutes of the five delay causes to integers that sum exactly to `arr_delay`."""
    total_minutes = F.col("arr_delay")
    cause_total = row_sum(map(F.col, CAUSE_MINUTES))
    shares = {
        cause: F.coalesce(F.try_divide(cause, cause_total), F.lit(default_share))
        for cause, default_share in DEFAULT_CAUSE_SHARES.items()
    }
    rounded_df = flights_df.fillna(0, ["arr_delay", *CAUSE_MINUTES]).withColumns(
        {
            "used_fallback": cause_total == 0,
            **{
                cause: round_half_up(total_minutes * share)
                for cause, share in shares.items()
            },
        }
    )
    reconciled_cols = reconcile_rounded_parts(
        total_minutes, [F.col(cause) for cause in CAUSE_MINUTES]
    )
    return rounded_df.select(
        "row_id",
        total_minutes,
        *(column.alias(cause) for column, cause in zip(reconciled_cols, CAUSE_MINUTES)),
        "used_fallback",
    )


def project_counts(
    flights_df: DataFrame,
    calibration: dict[str, tuple[str, float, float]] = CALIBRATION,
) -> DataFrame:
    """Project each record's counts by scaling and capping their rates, and derive the resulting delay minutes."""
    flight_count = F.greatest("arr_flights", F.lit(1))
    projected_counts = {
        name: round_half_up(
            flight_count
            * F.least(
                F.lit(max_rate), safe_divide(count_col, "arr_flights") * multiplier
            )
        )
        for name, (count_col, multiplier, max_rate) in calibration.items()
    }
    reported_avg_minutes = safe_divide("arr_delay", "arr_del15")
    minutes_per_delay = F.when(
        reported_avg_minutes > 0, reported_avg_minutes
    ).otherwise(DEFAULT_MINUTES_PER_DELAY)
    return flights_df.select(
        "row_id",
        flight_count.alias("projected_flights"),
        *(count.alias(name) for name, count in projected_counts.items()),
        round_half_up(projected_counts["projected_delayed"] * minutes_per_delay).alias(
            "projected_minutes"
        ),
    )


def cause_minutes_apportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each raw record's delay minutes across the five causes, preserving the total."""
    return apportion_minutes(read_table(spark, data_dir, "flights"))


def calibrated_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each raw record's counts using the default calibration."""
    return project_counts(read_table(spark, data_dir, "flights"))
