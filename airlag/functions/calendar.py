"""Month arithmetic and calendar features for the models."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = range(1, 13)
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# The months in which each season flag is 1.
SEASONS = {
    "is_summer": [6, 7, 8],
    "is_winter": [12, 1, 2],
    "is_holiday_season": [11, 12],
}


def month_index(year: int, month: int) -> int:
    """Return a sequential month index in which consecutive months differ by 1."""
    return year * 12 + month


def period() -> Column:
    """Compute `month_index` from the `year` and `month` columns."""
    return F.col("year") * 12 + F.col("month")


def explode_months() -> Column:
    """Explode each row into twelve rows, for months 1 to 12."""
    return F.explode(F.lit(list(MONTHS)))


def _lookup_by_month(month: Column, values: list) -> Column:
    return F.get(F.lit(values), month - 1)


def month_name(month: Column) -> Column:
    """Return 'Jan' to 'Dec', or the number as a string if it is not a valid month."""
    return F.coalesce(_lookup_by_month(month, MONTH_NAMES), month.cast("string"))


def season_flags(month: Column) -> dict[str, Column]:
    return {flag: month.isin(months).cast("int") for flag, months in SEASONS.items()}


def calendar_features(month: Column) -> dict[str, Column]:
    """Return season flags and a cyclical month encoding that keeps December adjacent to January."""
    angles = [2 * math.pi * month_number / 12 for month_number in MONTHS]
    # Adding 0.0 normalises -0.0 to 0.0.
    return {
        "month_sin": _lookup_by_month(
            month, [round(math.sin(angle), 6) + 0.0 for angle in angles]
        ),
        "month_cos": _lookup_by_month(
            month, [round(math.cos(angle), 6) + 0.0 for angle in angles]
        ),
        **season_flags(month),
    }


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000)
