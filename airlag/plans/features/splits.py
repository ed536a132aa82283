"""Split months chronologically into train, validation and test sets to prevent temporal leakage."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.functions.calendar import period
from airlag.functions.risk import is_delayed
from airlag.plans.medallion.silver import read_silver
from airlag.schema import YEAR_MONTH
from airlag.sources.workspace import materialize

# Reporting began in this year; earlier dates are data entry errors and are excluded from training.
FIRST_TRAINING_YEAR = 2003
MIN_GUARDED_MONTHS = 10


@dataclass(frozen=True)
class SplitFractions:
    """The fraction of months assigned to each split."""

    train: float = 0.7
    val: float = 0.2
    test: float = 0.1

    def __post_init__(self) -> None:
        fractions = (self.train, self.val, self.test)
        if min(fractions) <= 0 or not math.isclose(sum(fractions), 1.0):
            raise ValueError(
                f"split fractions must be positive and add up to 1, not {fractions}"
            )


def collect_distinct_periods(df: DataFrame) -> list[int]:
    """Collect the distinct months in `df` as ascending periods. The calendar bounds the result size."""
    periods = [row[0] for row in df.select(period()).distinct().collect()]
    if None in periods:
        raise ValueError("every row needs a year and a month")
    return sorted(periods)


def _split_label(
    periods: Sequence[int], train_months: int, train_and_val_months: int
) -> Column:
    def is_in_first_periods(count: int) -> Column:
        return period() <= periods[count - 1] if count else F.lit(False)

    return (
        F.when(is_in_first_periods(train_months), "train")
        .when(is_in_first_periods(train_and_val_months), "val")
        .otherwise("test")
    )


def plain_split(
    periods: Sequence[int], fractions: SplitFractions = SplitFractions()
) -> Column:
    """Return the split label, giving train and validation each their fraction of `periods`, rounded down."""
    train_months = math.floor(fractions.train * len(periods))
    return _split_label(
        periods, train_months, train_months + math.floor(fractions.val * len(periods))
    )


def guarded_split(
    periods: Sequence[int], fractions: SplitFractions = SplitFractions()
) -> Column:
    """Return the split label, adjusting boundaries to avoid empty splits. Requires at least ten months."""
    count = len(periods)
    if count < MIN_GUARDED_MONTHS:
        raise ValueError(
            f"a split needs at least {MIN_GUARDED_MONTHS} distinct months, but there are {count}"
        )
    train_months = max(1, math.floor(fractions.train * count))
    train_and_val_months = max(
        train_months + 1, math.floor((fractions.train + fractions.val) * count)
    )
    return _split_label(periods, train_months, min(count - 1, train_and_val_months))


def _count_by_month(silver: DataFrame) -> DataFrame:
    count_aggs = [F.count("*").alias("records"), F.sum(is_delayed()).alias("positives")]
    return materialize(silver.groupBy(*YEAR_MONTH).agg(*count_aggs))


def build_split_calendar(
    silver: DataFrame, fractions: SplitFractions = SplitFractions()
) -> DataFrame:
    """Label each month with its split under both strategies. `guarded_split` is null if there are too few months."""
    monthly_counts = _count_by_month(silver)
    periods = collect_distinct_periods(monthly_counts)
    guarded_label = (
        guarded_split(periods, fractions)
        if len(periods) >= MIN_GUARDED_MONTHS
        else F.lit(None).cast("string")
    )
    return monthly_counts.select(
        *YEAR_MONTH,
        period().alias("period"),
        "records",
        plain_split(periods, fractions).alias("plain_split"),
        guarded_label.alias("guarded_split"),
    )


def compute_class_balance(
    silver: DataFrame, fractions: SplitFractions = SplitFractions()
) -> DataFrame:
    """Compute the record count and positive (delayed) rate per split and year, along with split-level totals."""
    monthly_counts = _count_by_month(
        silver.filter(F.col("year") >= FIRST_TRAINING_YEAR)
    )
    yearly_counts = monthly_counts.groupBy(
        plain_split(collect_distinct_periods(monthly_counts), fractions).alias("split"),
        "year",
    ).agg(F.sum("records").alias("records"), F.sum("positives").alias("positives"))
    split_window = Window.partitionBy("split")
    split_records = F.sum("records").over(split_window)
    return yearly_counts.withColumns(
        {
            "positive_rate": F.col("positives") / F.col("records"),
            "split_records": split_records,
            "split_share": split_records
            / monthly_counts.agg(F.sum("records")).scalar(),
            "split_positive_rate": F.sum("positives").over(split_window)
            / split_records,
        }
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each month to the train, validation or test split."""
    return build_split_calendar(read_silver(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size and class balance of the three splits by year."""
    return compute_class_balance(read_silver(spark, data_dir))
