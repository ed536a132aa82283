"""Test the delay rate forecaster, its prediction intervals and its feature attributions."""

from dataclasses import replace
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlag.plans.features.rate_features import RATE_FEATURES
from airlag.plans.medallion.silver import clean_reports, materialize_monthly_rates
from airlag.plans.models import intervals
from airlag.plans.models.attributions import with_contributions, with_top_features
from airlag.plans.models.intervals import backtest, with_intervals
from airlag.plans.models.outlook import publish_outlook
from airlag.plans.models.rate_forecast import (
    RATE_TREE_SETTINGS,
    forecast_rates,
    upsert_forecasts,
    train_rate_model,
)
from airlag.plans.reports.forecasts import get_latest_forecasts, monitoring_summary
from airlag.schema import ROUTE_MONTH, TOP_FEATURES
from airlag.sources.datasets import read_table
from airlag.sources.workspace import materialize
from tests.made_up import flights, generate_seasonal_reports

ACTIVE_ROUTES = 37


@pytest.fixture(scope="module")
def history(spark):
    """Return monthly rates including the forecast year, which tests use as actuals but forecasts must not read."""
    edge_cases = [
        {"carrier": "gone", "year": 2019},
        {"carrier": "once", "year": 2022, "arr_del15": 300},
        {"year": None},
    ]
    return materialize_monthly_rates(
        clean_reports(
            flights(spark, generate_seasonal_reports(range(2014, 2027)) + edge_cases)
        )
    )


@pytest.fixture(scope="module")
def run(history, tmp_path_factory):
    settings = replace(RATE_TREE_SETTINGS, trees=6, learning_rate=0.4, min_leaf_rows=20)
    return train_rate_model(history, str(tmp_path_factory.mktemp("runs")), settings)


@pytest.fixture(scope="module")
def forecasts(history, run):
    return materialize(forecast_rates(history, run, 2026))


def test_model_outperforms_training_mean_on_test_years(history, run):
    history_pdf = history.toPandas()
    train_pdf = history_pdf[history_pdf.year <= 2018]
    test_pdf = history_pdf[history_pdf.year.between(2019, 2022)]
    assert run.details["test"]["rows"] == len(test_pdf)
    assert (
        run.details["test"]["mae"]
        < 0.75 * (test_pdf.delay_rate - train_pdf.delay_rate.mean()).abs().mean()
    )


def test_forecasts_twelve_months_per_active_route_without_leakage(
    history, run, forecasts
):
    assert (
        forecasts.select(*ROUTE_MONTH).distinct().count()
        == forecasts.count()
        == 12 * ACTIVE_ROUTES
    )
    past_only_forecasts_df = forecast_rates(history.where("year < 2026"), run, 2026)
    assert (
        past_only_forecasts_df.join(
            forecasts, [*ROUTE_MONTH, "predicted_delay_rate"], "left_anti"
        ).count()
        == 0
    )


def test_active_routes_are_filtered_before_exploding_months(history, run, capsys):
    forecast_rates(history, run, 2026).explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("LeftSemi")


def test_intervals_cover_actual_rates_and_widen_for_low_volume_routes(
    history, run, forecasts
):
    intervals_df = with_intervals(forecasts, backtest(history, run))
    pdf = intervals_df.join(
        history.select(*ROUTE_MONTH, "delay_rate"), ROUTE_MONTH
    ).toPandas()
    assert pdf.predicted_delay_rate.between(
        pdf.prediction_lower, pdf.prediction_upper
    ).all()
    assert pdf.delay_rate.between(
        pdf.prediction_lower, pdf.prediction_upper
    ).mean() == pytest.approx(0.9, abs=0.05)
    widths = (
        (pdf.prediction_upper - pdf.prediction_lower).groupby(pdf.arr_flights).mean()
    )
    assert widths[30] > 1.5 * widths[400]


def test_backtest_includes_routes_without_january_report_and_excludes_future_volume(
    spark, run
):
    reports = [
        {"year": 2019, "month": 5},
        {"month": 3, "arr_flights": 900},
        {"year": 2021, "month": 7},
    ]
    backtest_df = backtest(
        materialize_monthly_rates(clean_reports(flights(spark, reports))), run
    )
    assert sorted(backtest_df.select("year", "month", "arr_flights").collect()) == [
        (2020, 3, 100),
        (2021, 7, 500),
    ]


def test_backtest_builds_features_only_for_reported_test_months(
    spark, run, monkeypatch
):
    reports = [
        {"year": 2017, "month": 5},
        {"year": 2021, "month": 7},
        {"year": 2024},
        {"carrier": "old", "year": 2012},
    ]
    scored_rows = []
    monkeypatch.setattr(
        intervals,
        "with_predicted_rate",
        lambda df, _: scored_rows.extend(df.collect()) or df,
    )
    backtest(materialize_monthly_rates(clean_reports(flights(spark, reports))), run)
    assert [
        (row.year, row.month, row.is_summer, row.pair_lag1) for row in scored_rows
    ] == [(2021, 7, 1, 0.1)]


def test_intervals_span_full_range_with_insufficient_backtest_data(
    history, run, forecasts
):
    bounds_df = with_intervals(forecasts, backtest(history, run).limit(3)).select(
        "prediction_lower", "prediction_upper"
    )
    assert set(bounds_df.collect()) == {(0.0, 1.0)}


def brute_force_shapley_values(tree: dict, feature_values: list[float]) -> np.ndarray:
    """Average each feature's marginal contribution over all subsets of the other features, encoded as bitmasks."""
    num_features = len(feature_values)
    subsets = np.arange(1 << num_features)

    def compute_expected_values(node_id: int) -> np.ndarray:
        node = tree[node_id]
        if node.leftChild < 0:
            return np.full(len(subsets), node.prediction)
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left_fraction = tree[node.leftChild].rawCount / node.rawCount
        left_prob = np.where(
            subsets >> feature & 1, feature_values[feature] <= threshold, left_fraction
        )
        return left_prob * compute_expected_values(node.leftChild) + (
            1 - left_prob
        ) * compute_expected_values(node.rightChild)

    predictions = compute_expected_values(0)
    weights = np.array(
        [
            1 / (num_features * comb(num_features - 1, subset.bit_count()))
            for subset in range(len(subsets) - 1)
        ]
    )
    coalitions = [
        subsets[subsets >> feature & 1 == 0] for feature in range(num_features)
    ]
    return np.array(
        [
            weights[s] @ (predictions[s | 1 << feature] - predictions[s])
            for feature, s in enumerate(coalitions)
        ]
    )


def test_contributions_match_brute_force_shapley_values(spark, run, forecasts):
    trees = {}
    for tree_id, node in spark.read.parquet(f"{run.artifact('model')}/data").collect():
        trees.setdefault(tree_id, {})[node.id] = node
    weights = run.predictor.model.treeWeights

    attribution_rows = (
        with_top_features(with_contributions(forecasts, run))
        .orderBy(*ROUTE_MONTH)
        .collect()
    )
    for row in attribution_rows:
        assert row.base_rate + sum(row.contributions.values()) == pytest.approx(
            row.predicted_delay_rate
        )
        ranked_features = sorted(
            row.contributions, key=lambda name: (-abs(row.contributions[name]), name)
        )
        assert [row[name] for name in TOP_FEATURES] == ranked_features[:3]
    for row in attribution_rows[::89]:
        feature_values = [row[name] for name in RATE_FEATURES]
        expected = sum(
            weights[tree_id] * brute_force_shapley_values(tree, feature_values)
            for tree_id, tree in trees.items()
        )
        assert [row.contributions[name] for name in RATE_FEATURES] == pytest.approx(
            expected, abs=1e-12
        )


def test_outlook_forecasts_are_upserted_and_readable_by_reports(
    spark, history, sample_dir, tmp_path
):
    history.write.parquet(f"{tmp_path}/silver")
    settings = replace(RATE_TREE_SETTINGS, trees=3)
    initial_df = publish_outlook(
        spark,
        f"{tmp_path}/silver",
        f"{tmp_path}/runs",
        str(tmp_path),
        2026,
        settings=settings,
    )
    is_within_interval = F.col("predicted_delay_rate").between(
        F.col("prediction_lower"), F.col("prediction_upper")
    )
    assert initial_df.dropna().where(is_within_interval).count() == 12 * ACTIVE_ROUTES
    assert initial_df.dtypes == read_table(spark, sample_dir, "ml_predictions").dtypes
    upserted_df = upsert_forecasts(
        initial_df.where("month = 3").withColumn("risk_category", F.lit("critical")),
        str(tmp_path),
    )
    summary = monitoring_summary(get_latest_forecasts(upserted_df)).first()
    assert upserted_df.count() == summary.total_predictions == 12 * ACTIVE_ROUTES
    assert summary.critical_risk_routes == ACTIVE_ROUTES
