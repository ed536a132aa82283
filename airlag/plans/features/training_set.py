"""Build a weighted training set without target leakage, and impute missing values with medians."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.arithmetic import row_sum
from airlag.functions.calendar import period
from airlag.functions.model_inputs import sample_weight
from airlag.operators.quantiles import column_medians
from airlag.plans.features.splits import (
    FIRST_TRAINING_YEAR,
    SplitFractions,
    collect_distinct_periods,
    plain_split,
)
from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.silver import materialize_monthly_rates, read_silver
from airlag.schema import (
    CALENDAR_FEATURES,
    LAG_FEATURES,
    ORIGIN_MONTH,
    VOLUME_FEATURES,
    check_target_leakage,
)
from airlag.sources import files
from airlag.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

TRAINING_FEATURES = (*VOLUME_FEATURES, *CALENDAR_FEATURES, *LAG_FEATURES)
# Exclude the first month and this many after it, since their three-month means are incomplete.
WARM_UP_MONTHS = 3

Medians = dict[str, float | None]


def build_training_set(
    silver: DataFrame,
    weighting: str = "sqrt_flights",
    features: Sequence[str] = TRAINING_FEATURES,
    fractions: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Return the target, split, sample weight and `features` per route-month. Lags with no history stay null."""
    check_target_leakage(features)
    weight = sample_weight("arr_flights", weighting)
    periods = collect_distinct_periods(
        silver.filter(F.col("year") >= FIRST_TRAINING_YEAR)
    )
    periods = [month for month in periods if month > periods[0] + WARM_UP_MONTHS]
    return (
        gold_features(silver, without_history="null")
        .filter(period() >= periods[0] if periods else F.lit(False))
        .select(
            *ORIGIN_MONTH,
            period().alias("period"),
            plain_split(periods, fractions).alias("split"),
            "is_delayed",
            weight.alias("sample_weight"),
            *features,
        )
    )


def null_counts(df: DataFrame, features: Sequence[str]) -> dict[str, int]:
    """Count nulls per feature, omitting features that have none."""
    counts = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in features)
    ).first()
    return {name: count for name, count in counts.asDict().items() if count}


def compute_train_medians(df: DataFrame, features: Sequence[str]) -> Medians:
    """Compute each feature's exact median over the train split, or None if it has no non-null values there."""
    return column_medians(df.filter(F.col("split") == "train"), features)


def fill_with_medians(df: DataFrame, medians: Medians) -> DataFrame:
    """Impute nulls with each feature's median, and record the number of imputed values per row in `imputed`."""
    fill_values = {
        name: median for name, median in medians.items() if median is not None
    }
    return df.withColumns(
        {
            "imputed": row_sum(
                [F.lit(0), *(F.col(name).isNull().cast("int") for name in fill_values)]
            ),
            **{
                name: F.coalesce(name, F.lit(median))
                for name, median in fill_values.items()
            },
        }
    )


def impute_lags(df: DataFrame, medians_file: str) -> DataFrame:
    """Impute a training set's lag features, and save the medians for reuse at scoring time."""
    df = materialize(df)
    nulls_by_feature = null_counts(df, LAG_FEATURES)
    medians = compute_train_medians(df, LAG_FEATURES)
    log.info("nulls per feature: %s", nulls_by_feature)
    files.write_json(
        df.sparkSession,
        medians_file,
        {"medians": medians, "null_counts": nulls_by_feature},
    )
    return fill_with_medians(df, medians)


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set, weighted by the square root of each month's arrivals."""
    return build_training_set(materialize_monthly_rates(read_silver(spark, data_dir)))


def median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's lag features, with nulls imputed using medians from the train split only."""
    lags = training_frame(spark, data_dir).select(*ORIGIN_MONTH, "split", *LAG_FEATURES)
    return impute_lags(lags, f"{new_scratch_path(spark, 'imputation')}/medians.json")
