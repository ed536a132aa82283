"""As-of join: look up time series values relative to each probe row's time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(
    probes: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    time: Column,
    value_col: str,
) -> DataFrame:
    """Add `previous`, `current` and `latest` to each probe row, from `value_col` of the series with the same keys.

    These are the last value strictly before the probe's `time`, the value at that time, and the last
    value overall; each is null if there is none. Both sides are unioned and sorted once, avoiding a range join.
    Each side should have at most one row per key and time.
    """
    unioned = probes.withColumns({"_time": time, "_is_probe": F.lit(True)}).unionByName(
        series.select(*keys, time.alias("_time"), value_col), allowMissingColumns=True
    )
    window = Window.partitionBy(*keys).orderBy("_time")
    frames = {
        "previous": window.rangeBetween(Window.unboundedPreceding, -1),
        "current": window.rangeBetween(0, 0),
        "latest": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    as_of_columns = {
        name: F.last(value_col, ignorenulls=True).over(frame)
        for name, frame in frames.items()
    }
    return (
        unioned.withColumns(as_of_columns)
        .filter("_is_probe")
        .select(*probes.columns, *as_of_columns)
    )
