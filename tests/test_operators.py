"""Test the generic operators against brute-force results on skewed data, where a third of the rows share one key."""

import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlag.operators.asof import join_as_of
from airlag.operators.histogram import histogram
from airlag.operators.lookup import BROADCAST_LIMIT_SETTING, fits_broadcast, join_lookup
from airlag.operators.quantiles import column_medians, quartiles, value_ranks
from airlag.operators.ranking import latest_per_key
from airlag.operators.running import with_row_number, with_running_totals
from tests.comparison import assert_same_rows
from tests.conftest import configured
from tests.made_up import make_df

_rng = random.Random(5)
ROWS = [
    (n, "hot" if n % 3 == 0 else f"k{_rng.randrange(200)}", _rng.randrange(50))
    for n in range(3000)
]
GROUPS = {
    key: list(group)
    for key, group in groupby(
        sorted(ROWS, key=lambda row: row[1]), key=lambda row: row[1]
    )
}


@pytest.fixture
def rows(spark):
    return make_df(spark, ROWS, "id int, key string, value int")


def max_hot_key_share(df) -> float:
    """Return the largest fraction of the hot key's rows in a single partition."""
    counts = Counter(
        partition
        for key, partition in df.select("key", F.spark_partition_id()).collect()
        if key == "hot"
    )
    return max(counts.values()) / counts.total()


def test_latest_per_key_returns_one_complete_row_per_key(rows):
    expected = [
        max(group, key=lambda row: (row[2], row[0])) for group in GROUPS.values()
    ]
    assert_same_rows(latest_per_key(rows, ["key"], ["value", "id"]), expected)


def test_running_totals_distribute_hot_key_across_partitions(rows, as_if_large):
    expected = [
        (*row, prefix_sum, sum(value for *_, value in group))
        for group in GROUPS.values()
        for row, prefix_sum in zip(
            group, accumulate((value for *_, value in group), initial=0)
        )
    ]
    result_df = with_running_totals(rows, ["key"], ["id"], ["value"])
    assert_same_rows(result_df, expected)
    assert max_hot_key_share(result_df) < 0.6


def test_row_numbers_are_consecutive_across_partitions(rows, as_if_large):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    expected = [
        (*row, row_number, len(ROWS)) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert_same_rows(with_row_number(rows, [], [F.desc("value"), "id"]), expected)
    assert with_row_number(rows.limit(0), [], ["id"]).count() == 0


def test_quartiles_match_numpy(rows, as_if_large):
    expected = [
        (key, *np.quantile([value for *_, value in group], [0.25, 0.5, 0.75]).tolist())
        for key, group in GROUPS.items()
    ]
    assert_same_rows(
        value_ranks(rows, ["key"], "value").groupBy("key").agg(*quartiles("value")),
        expected,
    )


@pytest.mark.parametrize("bracket", [(0.495, 0.505), (0.1, 0.2), (0.5, 0.5)])
def test_medians_are_exact_even_outside_quantile_bracket(rows, as_if_large, bracket):
    medians = column_medians(
        rows.withColumn("nothing", F.lit(None)), ["nothing", "id", "value"], bracket
    )
    assert medians == {
        "nothing": None,
        "id": 1499.5,
        "value": np.median([value for *_, value in ROWS]),
    }


@pytest.mark.parametrize("how", ["left", "inner", "left_anti", "left_semi"])
def test_salted_join_matches_regular_join(spark, rows, as_if_large, how):
    rows = rows.union(make_df(spark, [(-1, None, 0)], rows.schema))
    lookup_df = make_df(
        spark, [("hot", 1), ("k7", 2), ("absent", 3)], "key string, extra int"
    )
    assert_same_rows(
        join_lookup(rows, lookup_df, ["key"], "id", how),
        rows.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(rows, as_if_large):
    assert (
        max_hot_key_share(
            join_lookup(rows, rows.groupBy("key").count(), ["key"], "id", "inner")
        )
        < 0.6
    )


def test_broadcast_check_measures_bytes_not_rows(spark):
    with configured(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert fits_broadcast(make_df(spark, [("x",)] * 20, "key string"))
        assert not fits_broadcast(make_df(spark, [("x" * 2000,)], "key string"))


def test_as_of_join_finds_previous_current_and_latest(spark):
    series_df = make_df(
        spark,
        [("a", 2, "two"), ("a", 5, "five"), ("b", 1, "other")],
        "key string, time int, value string",
    )
    probe_df = make_df(
        spark,
        [("a", 1), ("a", 2), ("a", 5), ("a", 9), ("c", 3)],
        "key string, time int",
    )
    expected = [
        ("a", 1, None, None, "five"),
        ("a", 2, None, "two", "five"),
        ("a", 5, "two", "five", "five"),
        ("a", 9, "five", None, "five"),
        ("c", 3, None, None, None),
    ]
    assert_same_rows(
        join_as_of(probe_df, series_df, ["key"], F.col("time"), "value"), expected
    )


def test_histogram_of_constant_column_spans_one_unit(spark):
    bins_df = histogram(
        make_df(spark, [(3.0,)] * 4, "value double"), [], "value", 2, {"rows": F.lit(1)}
    )
    assert_same_rows(bins_df, [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 4)])
