"""Delay thresholds, risk scores, severity levels and traffic-light labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlag.functions.arithmetic import round_half_up, row_sum

# A month is labelled delayed when its share of late arrivals exceeds this threshold.
DELAY_THRESHOLD = 0.20
# A route-month triggers an alert at or above this probability.
ALERT_CUTOFF = 0.20

# Severity levels in ascending order, and the lower bound of each level after the first.
LEVELS = ["low", "medium", "high", "critical"]
RISK_CATEGORY_CUTS = (0.3, 0.5, 0.7)
ALERT_LEVEL_CUTS = (50, 70, 85)
TRAFFIC_LIGHTS = ["green", "amber", "red"]

# The forecast delay rate at which the risk score reaches 1.
FULL_RISK_RATE = 0.5


def band(
    value: Column, cuts: Sequence[float], labels: Sequence[str], strict: bool = False
) -> Column:
    """Return the label of the bin containing `value`. Boundary values go in the upper bin unless `strict` is set."""
    bin_index = row_sum(
        (value > cut if strict else value >= cut).cast("int") for cut in cuts
    )
    return F.get(F.lit(list(labels)), bin_index)


def is_delayed(threshold: float = DELAY_THRESHOLD) -> Column:
    """Return 1 if `delay_rate` exceeds the threshold, otherwise 0."""
    return (F.col("delay_rate") > threshold).cast("int")


def risk_category(
    probability: Column, cuts: Sequence[float] = RISK_CATEGORY_CUTS
) -> Column:
    return band(probability, cuts, LEVELS)


def percent_risk_score(probability: Column) -> Column:
    """Convert a probability to a score from 0 to 100, rounded to one decimal."""
    return round_half_up(1000 * probability) / 10.0


def alert_level(risk_score: Column) -> Column:
    """Return the severity level for a risk score from 0 to 100."""
    return band(risk_score, ALERT_LEVEL_CUTS, LEVELS)


def rate_risk_score(delay_rate: Column) -> Column:
    """Convert a forecast delay rate to a risk score from 0 to 1."""
    return F.least(delay_rate / FULL_RISK_RATE, F.lit(1.0))
