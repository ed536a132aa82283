"""Test that optimizations to bound the lag feature computation do not change its results."""

from pyspark import SparkContext

from airlag.plans.features import series
from airlag.plans.features.rate_features import (
    RATE_SERIES_FEATURES,
    RATE_SERIES_LOOKBACK_MONTHS,
)
from airlag.plans.medallion.silver import clean_reports, materialize_monthly_rates
from airlag.plans.models.rate_forecast import build_forecast_inputs
from airlag.schema import LAG_FEATURES, ROUTE_MONTH
from tests.comparison import assert_same_rows
from tests.made_up import flights, generate_seasonal_reports

REPORTS = [
    row
    for n, row in enumerate(generate_seasonal_reports(range(2019, 2021)))
    if n % 5 and n % 24 <= 4 + n // 24
]


def test_bounded_lookback_lags_match_full_history(spark, capsys):
    history_df = materialize_monthly_rates(clean_reports(flights(spark, REPORTS)))
    expected = series.build_future_month_features(
        history_df, 2021, 1, RATE_SERIES_FEATURES
    )
    assert_same_rows(
        series.build_future_month_features(
            history_df, 2021, 1, RATE_SERIES_FEATURES, RATE_SERIES_LOOKBACK_MONTHS
        ),
        expected,
    )
    build_forecast_inputs(history_df, 2021).explain()
    assert "Window" not in capsys.readouterr().out


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    history_df = materialize_monthly_rates(clean_reports(flights(spark, REPORTS[:500])))
    assert series.with_lag_features(history_df).rdd.getNumPartitions() == 5


def test_future_month_lags_match_training_lags_and_use_single_sort(spark, capsys):
    routes = {(row["carrier"], row["airport"]) for row in REPORTS}
    future_reports = [
        {"carrier": carrier, "airport": airport, "year": 2021, "month": 1}
        for carrier, airport in routes
    ]
    history_df = materialize_monthly_rates(
        clean_reports(flights(spark, REPORTS + future_reports))
    )
    actual = series.build_future_month_features(history_df, 2021, 1)
    expected = series.with_lag_features(history_df).filter("year = 2021")
    assert_same_rows(
        actual.select(*ROUTE_MONTH, *LAG_FEATURES),
        expected.select(*ROUTE_MONTH, *LAG_FEATURES),
    )
    actual.explain()
    assert capsys.readouterr().out.count("Sort [") == 1
