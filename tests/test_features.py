from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlag.plans.features.encoding import fit_encoding, with_encoded_codes
from airlag.plans.features.series import build_future_month_features, with_lag_features
from airlag.plans.features.splits import (
    SplitFractions,
    guarded_split,
    collect_distinct_periods,
    plain_split,
    build_split_calendar,
)
from airlag.plans.features.training_set import impute_lags, build_training_set
from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.silver import clean_reports, materialize_monthly_rates
from airlag.schema import LAG_FEATURES, ROUTE_MONTH, SchemaError
from airlag.sources import files
from tests.comparison import assert_same_rows
from tests.made_up import flights, make_df, generate_seasonal_reports


@pytest.fixture(scope="module")
def history(spark):
    reports_with_gaps = [
        report
        for n, report in enumerate(generate_seasonal_reports(range(2020, 2021)))
        if n % 7
    ]
    return materialize_monthly_rates(clean_reports(flights(spark, reports_with_gaps)))


def select_lag_features(df):
    return df.select(*ROUTE_MONTH, *LAG_FEATURES)


def test_lag_features_exclude_current_and_future_months(history):
    modified_df = history.withColumn(
        "delay_rate", F.when(F.col("month") >= 6, 0.99).otherwise(F.col("delay_rate"))
    )
    assert_same_rows(
        *(
            select_lag_features(with_lag_features(df)).filter("month <= 6")
            for df in (history, modified_df)
        )
    )


def test_future_month_lags_match_training_lags(history):
    training_df = with_lag_features(history).filter("month = 9")
    assert_same_rows(
        select_lag_features(
            build_future_month_features(history, 2020, 9).join(
                history, ROUTE_MONTH, "left_semi"
            )
        ),
        select_lag_features(training_df),
    )


@pytest.mark.parametrize(
    "mode, value", [("own_rate", 0.1), ("null", None), ("zero", 0.0)]
)
def test_lag_features_use_fallback_when_history_is_missing(spark, mode, value):
    gold_df = gold_features(clean_reports(flights(spark, [{}])), without_history=mode)
    assert_same_rows(gold_df.select(*LAG_FEATURES), [[value] * 9])


@pytest.mark.parametrize(
    "count, plain, guarded",
    [
        (10, (7, 2, 1), (7, 2, 1)),
        (14, (9, 2, 3), (9, 3, 2)),
        (100, (70, 20, 10), (70, 19, 11)),
    ],
)
def test_split_sizes(spark, count, plain, guarded):
    months_df = make_df(
        spark, [(2000 + n // 6, 1 + n % 6) for n in range(count)], "year int, month int"
    )
    for split_fn, sizes in ((plain_split, plain), (guarded_split, guarded)):
        labels = [
            row[0]
            for row in months_df.select(
                split_fn(collect_distinct_periods(months_df))
            ).collect()
        ]
        assert labels == list(
            Counter(dict(zip(("train", "val", "test"), sizes))).elements()
        )


def test_splits_reject_invalid_fractions_and_periods(spark):
    for fractions in ((0.8, 0.2, 0.0), (0.7, 0.2, 0.2)):
        with pytest.raises(ValueError, match="positive and add up to 1"):
            SplitFractions(*fractions)
    with pytest.raises(ValueError, match="at least 10 distinct months"):
        guarded_split(range(9))
    with pytest.raises(ValueError, match="a year and a month"):
        collect_distinct_periods(flights(spark, [{"month": None}]))
    single_month_df = build_split_calendar(clean_reports(flights(spark, [{}])))
    assert_same_rows(
        single_month_df.select("plain_split", "guarded_split"), [("test", None)]
    )


def test_training_set_rejects_target_leakage_and_unknown_weighting(history):
    with pytest.raises(SchemaError, match="arr_del15"):
        build_training_set(history, features=["arr_flights", "arr_del15"])
    with pytest.raises(ValueError, match="weighting"):
        build_training_set(history, weighting="squared")


def test_imputation_medians_are_fit_on_train_split_and_saved(spark, tmp_path):
    rows = [("train", 1.0), ("train", 2.0), ("val", 90.0), ("test", None)]
    df = make_df(spark, rows, "split string, pair_lag1 double")
    df = df.withColumns({name: F.lit(None).cast("double") for name in LAG_FEATURES[1:]})
    imputed_df = impute_lags(df, f"{tmp_path}/medians.json").filter("split = 'test'")
    assert_same_rows(
        imputed_df.select("pair_lag1", "carrier_lag1", "imputed"), [(1.5, None, 1)]
    )
    saved_stats = files.read_json(spark, f"{tmp_path}/medians.json")
    assert (
        saved_stats["medians"]["pair_lag1"],
        saved_stats["null_counts"]["pair_lag1"],
    ) == (1.5, 1)


def test_unseen_category_is_encoded_as_null(spark, history):
    encoded_df = with_encoded_codes(
        flights(spark, [{"carrier": "C2", "airport": "new"}]), fit_encoding(history)
    )
    assert_same_rows(
        encoded_df.select("carrier_encoded", "airport_encoded"), [(2, None)]
    )
