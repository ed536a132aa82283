import csv

import pytest
from pyspark.sql import functions as F

from airlag.functions.calendar import utc_date
from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.silver import clean_reports
from airlag.plans.reports.correlations import compute_correlation_matrix
from airlag.plans.reports.forecast_alerts import write_alert_reports
from airlag.plans.reports.operator_alerts import list_alerts
from airlag.plans.serving.feature_store import (
    get_earliest_documents,
    to_feature_documents,
    reconcile_feature_store,
)
from airlag.plans.serving.prediction_log import (
    LogFilter,
    delete_predictions,
    get_history_page,
    history_pages,
    log_table,
)
from airlag.schema import SchemaError
from airlag.sources.datasets import read_path, read_table
from tests.comparison import assert_same_rows
from tests.made_up import at, flights, make_df


def gold(spark, reports):
    return gold_features(clean_reports(flights(spark, reports)))


def test_reconciliation_counts_missing_extra_and_outdated_documents(spark):
    store_df = to_feature_documents(
        gold(spark, [{"year": 2019}, {}, {"month": 2}, {"month": 3}])
    )
    gold_df = gold(
        spark, [{"year": 2019}, {"arr_del15": 11}, {"month": 2}, {"month": 4}]
    )
    assert_same_rows(
        reconcile_feature_store(gold_df, store_df),
        [(2019, 1, 1, 0, 0, 0, True), (2020, 3, 3, 1, 1, 2, False)],
    )


def test_feature_store_requires_all_feature_columns(spark):
    with pytest.raises(SchemaError, match="month_sin"):
        to_feature_documents(gold(spark, [{}]).drop("month_sin"))


def test_earliest_documents_limit_can_truncate_a_month(spark):
    reports = [
        {"month": month, "airport": airport} for month in (3, 1, 2) for airport in "BA"
    ]
    earliest_df = get_earliest_documents(
        to_feature_documents(gold(spark, reports)), limit=3
    )
    assert_same_rows(
        earliest_df.select("place", "month", "airport"),
        [(1, 1, "A"), (2, 1, "B"), (3, 2, "A")],
    )


def test_single_history_page_matches_full_pagination(spark, sample_dir):
    log_df = read_table(spark, sample_dir, "prediction_log")
    log_filter = LogFilter(year=2026)
    expected = (
        history_pages(log_df, log_filter, page_size=7)
        .filter("page = 3")
        .orderBy("place")
        .drop("page", "place")
    )
    assert (
        get_history_page(log_df, log_filter, page=3, page_size=7).collect()
        == expected.collect()
        != []
    )
    for invalid_kwargs in ({"page": 0}, {"page_size": 0}, {"page_size": 201}):
        with pytest.raises(ValueError):
            get_history_page(log_df, **invalid_kwargs)


def test_delete_predictions_reports_counts_and_is_idempotent(spark, tmp_path):
    entries_df = make_df(
        spark,
        [("a", at(0)), ("b", at(0)), ("c", None)],
        "request_id string, logged_at timestamp",
    )
    log = log_table(spark, f"{tmp_path}/log")
    log.replace(entries_df.withColumn("day", utc_date("logged_at")))
    calls = [
        (n, "delete_prediction", target, at())
        for n, target in enumerate(["a", "a", "c", "x", None])
    ]
    schema = "call_id bigint, call_type string, target_id string, called_at timestamp"
    make_df(spark, [*calls, (9, "get_prediction", "b", at())], schema).write.parquet(
        f"{tmp_path}/calls"
    )

    result = delete_predictions(spark, f"{tmp_path}/calls", log.path)
    assert (result.deleted, result.not_found, result.unknown_targets.collect()) == (
        2,
        1,
        [("x",)],
    )
    assert delete_predictions(spark, f"{tmp_path}/calls", log.path).deleted == 0
    assert_same_rows(log.read().drop("day"), [("b", at(0))])


def test_alert_reports_are_partitioned_by_month_and_sorted_by_rank(
    spark, sample_dir, tmp_path, as_if_large
):
    report_df = write_alert_reports(
        spark, f"{sample_dir}/ml_predictions.parquet", str(tmp_path), 2026
    )
    for month, row_count in report_df.groupBy("month").count().collect():
        part_files = sorted(
            tmp_path.glob(f"reports/report_month=2026-{month:02d}/*.csv")
        )
        ranks = [
            int(row["place"])
            for path in part_files
            for row in csv.DictReader(path.read_text().splitlines())
        ]
        assert ranks == list(range(1, row_count + 1))
    assert_same_rows(
        read_path(spark, f"{tmp_path}/alerts"),
        report_df.filter(F.col("probability") >= 0.2),
    )


def test_alerts_are_listed_newest_first(spark):
    rows = [
        ("a", "high", at(1)),
        ("b", "low", at(9)),
        ("c", "high", at(5)),
        ("d", "high", at(0)),
    ]
    alerts_df = make_df(spark, rows, "id string, severity string, created_at timestamp")
    assert [
        row.id for row in list_alerts(alerts_df, severity="high", limit=2).collect()
    ] == ["c", "a"]


def test_correlation_is_null_for_zero_variance_but_defined_for_small_variance(spark):
    df = make_df(
        spark,
        [(1.0, -1e-9, 5.0), (2.0, -2e-9, 5.0), (4.0, -4e-9, 5.0)],
        "x double, tiny double, flat double",
    )
    correlations = {
        (a, b): value
        for a, b, value in compute_correlation_matrix(df, df.columns).collect()
    }
    assert (correlations["x", "x"], correlations["x", "tiny"]) == pytest.approx((1, -1))
    assert correlations["flat", "flat"] is correlations["x", "flat"] is None
    assert compute_correlation_matrix(df.limit(1), df.columns).dropna().count() == 0
