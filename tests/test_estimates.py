"""Test that approximate queries stay within their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlag.plans.evaluation.scores import read_scores
from airlag.plans.reports.profiles import (
    compute_approx_quartiles,
    column_quartiles_approx,
)
from airlag.schema import MEASURES, ROUTE_MONTH
from airlag.sources.datasets import read_table
from airlag.streaming.dashboard import YEARLY_COVERAGE, live_distinct_approx
from airlag.streaming.model_quality import score_summary_approx
from tests.made_up import EdgeCaseTables, write_tables


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tmp_path_factory, sample_dir):
    if request.param == "sample":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp("odd"), sample_dir, EdgeCaseTables(seed=3)
    )


def test_streaming_roc_auc_error_is_bounded_by_near_ties(spark, data_dir):
    scores = defaultdict(lambda: ([], []))
    for row in read_scores(spark, data_dir).collect():
        scores[row.run_id, row.split][row.label].append(row.probability)

    estimates = score_summary_approx(spark, data_dir).collect()
    assert len(estimates) == len(scores)
    for row in estimates:
        negatives, positives = scores[row.run_id, row.split]
        assert (row.n_samples, row.positives) == (
            len(negatives) + len(positives),
            len(positives),
        )
        score_diffs = np.subtract.outer(positives, negatives)
        if score_diffs.size:
            near_tie_rate = np.mean((score_diffs != 0) & (abs(score_diffs) <= 0.0001))
            assert row.roc_auc == pytest.approx(
                np.mean(np.sign(score_diffs) + 1) / 2, abs=near_tie_rate / 2 + 1e-12
            )
        else:
            assert row.roc_auc is None


def test_streaming_distinct_counts_are_within_tolerance(spark, data_dir):
    keys_by_year = defaultdict(list)
    for carrier, airport, year, month in (
        read_table(spark, data_dir, "flights").select(*ROUTE_MONTH).dropna().collect()
    ):
        keys_by_year[year].append(
            (carrier, airport, (carrier, airport), (carrier, airport, month))
        )

    estimates = live_distinct_approx(spark, data_dir).collect()
    assert len(estimates) == len(keys_by_year)
    for year, record_count, *distinct_counts in estimates:
        assert record_count == len(keys_by_year[year])
        assert distinct_counts == pytest.approx(
            [len(set(keys)) for keys in zip(*keys_by_year[year])], rel=0.05, abs=2
        )


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    for row in (
        read_table(spark, data_dir, "flights").dropna(subset=["carrier"]).collect()
    ):
        for measure in MEASURES:
            if row[measure] is not None and math.isfinite(row[measure]):
                values[row.carrier, measure].append(row[measure])

    estimates = column_quartiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(values)
    for carrier, measure, value_count, *quartiles in estimates:
        column_values = np.array(values[carrier, measure])
        assert value_count == len(column_values)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in column_values
            assert (
                np.mean(column_values < value) - 0.01
                <= quantile
                <= np.mean(column_values <= value) + 0.01
            )


def test_sketches_stay_within_tolerance_at_high_cardinality(spark):
    id_col = F.col("id")
    route_columns = {
        "carrier": (id_col % 3).cast("string"),
        "airport": (id_col % 100_000).cast("string"),
    }
    df = spark.range(600_000).withColumns(
        {**route_columns, "year": F.lit(2020), "month": F.lit(1)}
    )
    assert YEARLY_COVERAGE.of_batch(df).first()[2:] == pytest.approx(
        (3, 100_000, 300_000, 300_000), rel=0.05
    )
    assert compute_approx_quartiles(df, "year", ["id"]).first()[3:] == pytest.approx(
        (150e3, 300e3, 450e3), abs=6000
    )


@pytest.mark.parametrize("size", [300, 1540, 5000, 80_000])
def test_distinct_estimates_ignore_duplicates_and_row_order(spark, size):
    constant_columns = {"carrier": F.lit("AA"), "year": F.lit(2020), "month": F.lit(1)}
    df = spark.range(0, size, 1, 1).withColumns(
        {"airport": F.col("id").cast("string"), **constant_columns}
    )
    variants = [
        df,
        df.sortWithinPartitions(F.desc("id")).limit(size),
        df.union(df).repartition(7),
    ]
    assert (
        len({YEARLY_COVERAGE.of_batch(variant).first()[2:] for variant in variants})
        == 1
    )
