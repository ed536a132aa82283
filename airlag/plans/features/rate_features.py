"""Features for the delay-rate regression model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.calendar import season_flags
from airlag.plans.features.series import lag, prior_mean, with_lag_features
from airlag.plans.medallion.silver import materialize_monthly_rates, read_silver
from airlag.schema import ROUTE_MONTH, SEASON_FLAGS

RATE_SERIES_FEATURES = {
    "lag1": lag(1),
    "lag2": lag(2),
    "lag3": lag(3),
    "rolling_3m": prior_mean(3),
    "rolling_6m": prior_mean(6),
}
# Maximum lookback of the features above, in observed months.
RATE_SERIES_LOOKBACK_MONTHS = 6
RATE_LAGS = [
    "pair_lag1",
    "pair_lag2",
    "pair_lag3",
    "carrier_lag1",
    "airport_lag1",
    "airport_lag2",
    "airport_lag3",
    "carrier_rolling_3m",
    "carrier_rolling_6m",
    "airport_rolling_3m",
    "airport_rolling_6m",
]
RATE_FEATURES = [*RATE_LAGS, "month", *SEASON_FLAGS]


@dataclass(frozen=True)
class YearSplit:
    """A train/test split by fixed years. Years after `last_train_year` form the test set."""

    first_year: int = 2010
    last_train_year: int = 2018
    last_year: int = 2022

    def __post_init__(self) -> None:
        if not self.first_year <= self.last_train_year < self.last_year:
            raise ValueError(
                f"there must be a year to train on and a later one to test on, unlike in {self}"
            )


def build_rate_training_set(
    silver: DataFrame, years: YearSplit = YearSplit()
) -> DataFrame:
    """Build features for the route-months within `years`, filling lags that have no history with 0."""
    split = F.when(F.col("year") <= years.last_train_year, "train").otherwise("test")
    route_months = silver.filter(
        F.col("year").between(years.first_year, years.last_year)
    )
    return (
        with_lag_features(route_months, RATE_SERIES_FEATURES)
        .select(*ROUTE_MONTH, split.alias("split"), "delay_rate", *RATE_LAGS)
        .fillna(0.0, RATE_LAGS)
        .withColumns(season_flags(F.col("month")))
    )


def regressor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delay-rate regressor's dataset: 2010 to 2018 for training, 2019 to 2022 for testing."""
    return build_rate_training_set(
        materialize_monthly_rates(read_silver(spark, data_dir))
    )
