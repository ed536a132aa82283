"""Test training and serving with small ensembles on synthetic routes with learnable delay rates."""

import csv
import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from airlag.plans.evaluation.registry import latest_run
from airlag.plans.ingest.history import load_history
from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.silver import clean_reports
from airlag.plans.models.alerting import (
    prepare_alert_training,
    read_history,
    score_month,
    train_alert_model,
)
from airlag.plans.models.comparison import compare_backends
from airlag.plans.models.learners import CLASSIFIERS, TreeSettings
from airlag.plans.models.nightly import retrain_and_score
from airlag.plans.models.production import rank_feature_importances, train_on_gold
from airlag.plans.models.runs import RunNotFoundError
from airlag.plans.serving.feature_lookup import resolve_features
from airlag.plans.serving.feature_store import write_feature_store
from airlag.plans.serving.predict import open_service, predict
from airlag.plans.serving.prediction_log import delete_predictions
from airlag.plans.serving.year_scoring import score_year
from airlag.schema import LAG_FEATURES, MODEL_FEATURES, ROUTE, ROUTE_MONTH, SchemaError
from airlag.sources.datasets import read_path, read_table
from airlag.sources.workspace import materialize
from airlag.streaming.predictions import serve_requests
from tests.comparison import assert_same_rows
from tests.made_up import (
    REQUEST_SCHEMA,
    at,
    flights,
    make_df,
    generate_seasonal_reports,
)
from tests.restarts import run_with_crash_and_restart

SMALL_TREE_SETTINGS = TreeSettings(
    trees=8, depth=3, learning_rate=0.3, min_leaf_rows=20
)
EDGE_CASE_REPORTS = [
    {
        "year": 2002,
        "month": 5,
        "carrier": "C0",
        "airport": "A0",
        "arr_flights": 10,
        "arr_del15": 1,
    },
    {
        "year": 2021,
        "month": 13,
        "carrier": "C0",
        "airport": "A0",
        "arr_flights": 10,
        "arr_del15": 1,
    },
    {
        "year": 2021,
        "month": 2,
        "carrier": "",
        "airport": "A0",
        "arr_flights": 10,
        "arr_del15": 1,
    },
    {
        "year": 2025,
        "month": 12,
        "carrier": "once",
        "airport": "Émi",
        "arr_flights": 2,
        "arr_del15": 9,
    },
]
REPORTS = generate_seasonal_reports(range(2021, 2026)) + EDGE_CASE_REPORTS


def roc_auc(pdf: pd.DataFrame, score_column: str = "probability") -> float:
    score_diffs = np.subtract.outer(
        pdf[pdf.label == 1][score_column].values,
        pdf[pdf.label == 0][score_column].values,
    )
    return np.mean(np.sign(score_diffs) + 1) / 2


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for part in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def gold(spark):
    return materialize(gold_features(clean_reports(flights(spark, REPORTS))))


@pytest.fixture(scope="module")
def production(gold, folder):
    write_feature_store(gold, f"{folder}/store")
    return train_on_gold(gold, f"{folder}/production", SMALL_TREE_SETTINGS)


@pytest.fixture(scope="module")
def history_file(folder):
    pd.DataFrame(REPORTS).to_csv(folder / "history.csv", index=False)
    return str(folder / "history.csv")


@pytest.fixture(scope="module")
def alert_model(spark, history_file, folder):
    return prepare_alert_training(read_history(spark, history_file, 2003, 2025)).train(
        f"{folder}/alerts", SMALL_TREE_SETTINGS
    )


@pytest.fixture(scope="module")
def requests_file(spark, folder):
    requests = {
        "exact": ("C3", "A8", 2024, 7),
        "again": ("C3", "A8", 2024, 7),
        "future": ("C3", "A8", 2026, 7),
        "unknown": ("", "A8", 2026, 1),
        "invalid": (None, "A8", 2026, 13),
    }
    rows = [
        (request_id, *route_month, at(40 * n))
        for n, (request_id, route_month) in enumerate(requests.items())
    ]
    make_df(spark, rows, REQUEST_SCHEMA).write.parquet(f"{folder}/requests")
    return f"{folder}/requests"


def test_production_model_outperforms_lag_baseline_on_test_split(production, gold):
    scored_pdf = production.scored.join(
        gold.withColumnRenamed("origin_airport", "airport"), ROUTE_MONTH
    ).toPandas()
    assert scored_pdf.groupby("split").size().to_dict() == {
        "train": 42 * 36,
        "val": 12 * 36,
        "test": 6 * 36 + 1,
    }
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert roc_auc(test_pdf) > roc_auc(test_pdf, "pair_lag1")
    assert production.run.details["splits"]["test"]["roc_auc"] == pytest.approx(
        roc_auc(test_pdf)
    )


def test_production_cutoff_is_lowest_that_maximizes_validation_accuracy(production):
    scored_pdf = production.scored.toPandas()
    val_pdf = scored_pdf[scored_pdf.split == "val"]
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    best_cutoff = max(
        (k / 100 for k in range(10, 90)),
        key=lambda cutoff: sum((val_pdf.probability >= cutoff) == val_pdf.label),
    )
    assert set(scored_pdf.cutoff) == {best_cutoff}
    assert all(scored_pdf.predicted == (scored_pdf.probability >= best_cutoff))
    assert production.run.details["cutoff"]["tp"] == sum(
        test_pdf.predicted & test_pdf.label
    )


def test_training_is_deterministic_across_partitioning_and_parallelism(
    production, gold, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    assert production.run.details["branching_trees"] == SMALL_TREE_SETTINGS.trees
    assert_same_rows(
        train_on_gold(gold.repartition(5), str(tmp_path), SMALL_TREE_SETTINGS).scored,
        production.scored,
    )


def test_boosting_supports_early_stopping(gold, tmp_path):
    run = train_on_gold(
        gold, str(tmp_path), replace(SMALL_TREE_SETTINGS, trees=600, stop_early=True)
    ).run
    assert run.predictor.model.getNumTrees < 60
    assert run.details["splits"]["test"]["roc_auc"] > 0.85


def test_feature_importances_sum_to_one_and_rank_lag_feature_first(spark, production):
    ranked_pdf = rank_feature_importances(spark, production.run).toPandas()
    assert (
        sorted(ranked_pdf.feature) == sorted(MODEL_FEATURES)
        and ranked_pdf.feature[0] in LAG_FEATURES
    )
    assert (
        ranked_pdf.importance.is_monotonic_decreasing
        and ranked_pdf.importance.sum() == pytest.approx(1)
    )


def test_requests_are_scored_by_saved_model_and_logged_once(
    spark, production, requests_file, folder, tmp_path
):
    for _ in range(2):
        responses_df = predict(
            spark,
            requests_file,
            f"{folder}/production",
            f"{folder}/store",
            str(tmp_path),
        )
    responses = {row.request_id: row for row in responses_df.collect()}
    offline_row = production.scored.where(
        "carrier = 'C3' AND airport = 'A8' AND year = 2024 AND month = 7"
    ).first()
    assert (
        responses["exact"].prediction
        == responses["again"].prediction
        == round(offline_row.probability, 4)
    )
    methods = [
        responses[request_id].lookup_method
        for request_id in ("exact", "future", "unknown")
    ]
    assert methods == ["exact_match", "fallback_latest", "defaults"]
    assert tuple(responses["invalid"]) == ("invalid", "error", None, None, None, None)

    log_df = read_path(spark, f"{tmp_path}/log").select(
        "request_id", "features_used.year", "features_used.is_summer"
    )
    assert_same_rows(
        log_df,
        [
            ("exact", 2024.0, 1.0),
            ("again", 2024.0, 1.0),
            ("future", 2026.0, 1.0),
            ("unknown", 2026.0, 0.0),
        ],
    )
    failed_df = read_path(spark, f"{tmp_path}/failed").select(
        "request_id", "invalid_fields"
    )
    assert_same_rows(failed_df, [("invalid", ["carrier", "month"])])


def test_batch_lookup_sorts_only_candidate_documents(
    spark, production, requests_file, folder, monkeypatch
):
    resolve_spy = Mock(wraps=resolve_features)
    monkeypatch.setattr("airlag.plans.serving.predict.resolve_features", resolve_spy)
    service = open_service(
        spark, production.run.folder, f"{folder}/store", f"{folder}/unused"
    )
    service.answer(read_path(spark, requests_file))
    _, documents_df = resolve_spy.call_args.args
    assert_same_rows(
        documents_df.select(*ROUTE_MONTH),
        [("C3", "A8", 2024, 7), ("C3", "A8", 2025, 12)],
    )


def test_rerun_does_not_restore_deleted_prediction(
    spark, production, requests_file, folder, tmp_path
):
    schema = "call_id bigint, call_type string, target_id string, called_at timestamp"
    make_df(spark, [(1, "delete_prediction", "exact", at())], schema).write.parquet(
        f"{tmp_path}/calls"
    )
    predict(
        spark, requests_file, production.run.folder, f"{folder}/store", str(tmp_path)
    )
    assert (
        delete_predictions(spark, f"{tmp_path}/calls", f"{tmp_path}/log").deleted == 1
    )
    predict(
        spark, requests_file, production.run.folder, f"{folder}/store", str(tmp_path)
    )
    assert_same_rows(
        read_path(spark, f"{tmp_path}/log").select("request_id"),
        [("again",), ("future",), ("unknown",)],
    )


def test_score_year_matches_served_predictions_and_preserves_other_years(
    spark, production, requests_file, folder, sample_dir, tmp_path
):
    serving_paths = production.run.folder, f"{folder}/store"
    for year in (2026, 2027, 2026):
        forecasts_df = score_year(spark, *serving_paths, f"{tmp_path}/forecasts", year)
    assert forecasts_df.dtypes == read_table(spark, sample_dir, "ml_predictions").dtypes
    assert_same_rows(
        forecasts_df.dropna().groupBy("year").count(),
        [(2026, 12 * 37), (2027, 12 * 37)],
    )
    response = (
        predict(spark, requests_file, *serving_paths, str(tmp_path))
        .where("request_id = 'future'")
        .first()
    )
    row = forecasts_df.where(
        "carrier = 'C3' AND origin_airport = 'A8' AND year = 2026 AND month = 7"
    ).first()
    assert (round(row.predicted_delay_rate, 4), row.risk_category) == (
        response.prediction,
        response.risk_category,
    )


def test_restarted_stream_matches_batch_predictions(
    spark, production, requests_file, folder, tmp_path
):
    source_dir = tmp_path / "arriving"
    serving_paths = (production.run.folder, f"{folder}/store")
    run_with_crash_and_restart(
        requests_file,
        source_dir,
        lambda: serve_requests(
            spark, str(source_dir), *serving_paths, f"{tmp_path}/stream"
        ),
    )
    predict(spark, requests_file, *serving_paths, f"{tmp_path}/bulk")
    for table in ("log", "failed"):
        stream_df, batch_df = (
            read_path(spark, f"{tmp_path}/{job}/{table}") for job in ("stream", "bulk")
        )
        assert_same_rows(stream_df.drop("logged_at"), batch_df.drop("logged_at"))


def test_serving_requires_production_run(
    spark, production, alert_model, requests_file, folder, tmp_path
):
    with pytest.raises(RunNotFoundError, match="run a training job first"):
        predict(spark, requests_file, str(tmp_path), f"{folder}/store", str(tmp_path))
    with pytest.raises(SchemaError, match="airport_encoded"):
        predict(
            spark,
            requests_file,
            alert_model.run.folder,
            f"{folder}/store",
            str(tmp_path),
        )


def test_alert_cutoff_is_highest_that_meets_min_recall(alert_model):
    scored_pdf = alert_model.scored.toPandas()
    positives_pdf = scored_pdf[(scored_pdf.split == "val") & (scored_pdf.label == 1)]
    best_cutoff = max(
        k / 100
        for k in range(1, 61)
        if np.mean(positives_pdf.probability > k / 100) >= 0.9
    )
    assert set(scored_pdf.cutoff) == {best_cutoff}
    assert all(scored_pdf.predicted == (scored_pdf.probability > best_cutoff))
    assert roc_auc(scored_pdf[scored_pdf.split == "test"]) > 0.85
    assert alert_model.run.details["null_counts"]["pair_lag1"] == 37


def test_alert_training_rejects_short_history_and_missing_columns(spark, tmp_path):
    pd.DataFrame(REPORTS[:9]).to_csv(tmp_path / "short.csv")
    with pytest.raises(ValueError, match="at least 10 distinct months"):
        train_alert_model(spark, f"{tmp_path}/short.csv", f"{tmp_path}/runs")
    pd.DataFrame(REPORTS).drop(columns=["year", "arr_del15"]).to_csv(
        tmp_path / "narrow.csv"
    )
    with pytest.raises(SchemaError, match="arr_del15, year"):
        train_alert_model(spark, f"{tmp_path}/narrow.csv", f"{tmp_path}/runs")


def test_monthly_report_ranks_routes_by_recent_delays(
    spark, alert_model, history_file, folder, tmp_path
):
    report_pdf = score_month(
        spark, history_file, f"{folder}/alerts", str(tmp_path), 2026, 2
    ).toPandas()
    assert list(
        report_pdf.sort_values(
            ["probability", *ROUTE], ascending=[False, True, True]
        ).place
    ) == list(range(1, 38))

    history_pdf = (
        pd.DataFrame(REPORTS)
        .query("year == 2025 and month >= 10")
        .eval("rate = arr_del15 / arr_flights")
    )
    joined_pdf = report_pdf.merge(
        history_pdf.groupby(ROUTE, as_index=False).rate.mean()
    )
    assert joined_pdf.probability.rank().corr(joined_pdf.rate.rank()) > 0.6

    assert [int(row["place"]) for row in read_csv_rows(tmp_path / "report")] == list(
        range(1, 38)
    )
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert (summary["rows"], summary["alerts"]) == (
        37,
        sum(report_pdf.probability >= 0.2),
    )
    assert [row["place"] for row in summary["riskiest"]] == list(range(1, 11))


def test_one_failing_backend_does_not_stop_the_others(spark, history_file, tmp_path):
    # The SparkSession can't be serialized after a load, so models must not hold a reference to it.
    load_history(spark, history_file, f"{tmp_path}/landing")
    backends = ["unknown", *CLASSIFIERS]
    comparison_df = compare_backends(
        spark,
        history_file,
        f"{tmp_path}/runs",
        f"{tmp_path}/table",
        backends,
        trees=SMALL_TREE_SETTINGS,
    )
    failed_run, *successful_runs = comparison_df.collect()
    assert (failed_run.status, failed_run.run_id) == (
        "error",
        None,
    ) and "unknown" in failed_run.error
    assert all(
        row.status == "ok" and row.test_roc_auc > 0.85 for row in successful_runs
    )
    assert {path.name for path in (tmp_path / "runs").iterdir()} == {
        row.run_id for row in successful_runs
    }
    assert [row["backend"] for row in read_csv_rows(tmp_path / "table")] == sorted(
        backends
    )


def test_nightly_run_is_idempotent(spark, tmp_path):
    flights(spark, REPORTS).write.parquet(f"{tmp_path}/landing")
    for _ in range(2):
        scored_df = retrain_and_score(
            spark,
            f"{tmp_path}/landing",
            str(tmp_path),
            2026,
            2,
            "007",
            trees=SMALL_TREE_SETTINGS,
        )
    assert scored_df.count() == 37
    assert_same_rows(read_path(spark, f"{tmp_path}/predictions"), scored_df)
    assert_same_rows(
        read_path(spark, f"{tmp_path}/alerts"),
        scored_df.where(F.col("probability") >= F.col("cutoff")),
    )
    metadata_df = read_path(spark, f"{tmp_path}/run_metadata")
    assert_same_rows(metadata_df.select("run_id", "train_rows"), [("007", 42 * 36)])
    assert_same_rows(latest_run(metadata_df), metadata_df)


def test_nightly_run_uses_all_months_before_target_month(spark, tmp_path):
    flights(spark, generate_seasonal_reports(range(2026, 2028))).write.parquet(
        f"{tmp_path}/landing"
    )
    retrain_and_score(
        spark,
        f"{tmp_path}/landing",
        str(tmp_path),
        2027,
        3,
        trees=replace(SMALL_TREE_SETTINGS, trees=1),
    )
    run = read_path(spark, f"{tmp_path}/run_metadata").first()
    assert run.train_rows + run.val_rows + run.test_rows == 14 * 36
