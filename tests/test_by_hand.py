"""Test named queries on small synthetic inputs against hand-computed results: ties, nulls and boundary values."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airlag.plans.evaluation.curves import run_comparison
from airlag.plans.evaluation.cutoffs import class_report
from airlag.plans.evaluation.drift import served_prediction_drift
from airlag.plans.evaluation.errors import forecast_error
from airlag.plans.evaluation.registry import register_runs, show_latest_run
from airlag.plans.features.row_lags import notebook_lag_features
from airlag.plans.medallion.combined_history import history_stream_merge
from airlag.plans.medallion.gold_bi import gold_bi_ranks
from airlag.plans.models.baseline import baseline_backtest, baseline_roll_forward
from airlag.plans.reports.forecast_alerts import alert_digest
from airlag.plans.reports.forecasts import compact_forecasts, forecast_compaction
from airlag.plans.reports.operator_alerts import (
    active_alerts,
    alert_list,
    alert_stats,
    show_alerts,
)
from airlag.plans.reports.stored import ReportFilter, run_report
from airlag.plans.serving.prediction_log import prediction_lookup
from airlag.plans.serving.requests import batch_request_summary, request_validation
from tests.comparison import assert_same_rows
from tests.made_up import at

ROUTE_MONTH = {"carrier": "A", "airport": "X", "year": 2025, "month": 1}


@pytest.fixture
def tables(sample_dir, tmp_path):
    """Write the given tables using the sample schemas and return their directory. Omitted fields are null."""

    def write(**rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write


def make_rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [{**defaults, **dict(zip(columns.split(), row))} for row in values]


def reports(*values: tuple) -> list[dict]:
    """Build 2025 reports with 100 arrivals each from (carrier, airport, month, delayed arrivals) tuples."""
    defaults = {"year": 2025, "arr_flights": 100, "id": "", "ingestion_timestamp": at()}
    return make_rows(
        "row_id carrier airport month arr_del15",
        *((n, *row) for n, row in enumerate(values)),
        **defaults,
    )


def forecasts(columns: str, *values: tuple) -> list[dict]:
    return make_rows(
        columns,
        *values,
        **ROUTE_MONTH,
        origin_airport="X",
        created_at=at(),
        model_version="v1",
    )


def make_score_rows(*values: tuple) -> list[dict]:
    return make_rows("run_id split label probability", *values)


def calls(*values: tuple) -> list[dict]:
    return make_rows("call_id call_type target_id called_at", *values)


def test_tied_rates_share_rank_and_skip_next_rank(spark, tables):
    flights = reports(
        ("A", "X", 1, 10),
        ("B", "X", 1, 20),
        ("B", "Y", 1, None),
        ("C", "Y", 1, 11),
        ("C", "Y", 2, 99),
    )
    assert_same_rows(
        gold_bi_ranks(spark, tables(flights=flights)).drop("year"),
        [
            ("A", "X", 1, 0.1, 1, 0.15, 2),
            ("B", "X", 1, 0.1, 1, 0.15, 2),
            ("B", "Y", 1, 0.1, 1, 0.055, 1),
            ("C", "Y", 1, 0.11, 3, 0.055, 1),
            ("C", "Y", 2, 0.99, 1, 0.99, 1),
        ],
    )


def test_merge_precedence_is_stream_then_history_then_landed(spark, tables):
    csv_rows = [("2", "50", "5"), ("2", "50", "6"), ("2", "0", "9"), ("3", "70", "7")]
    payload = b'{"year": 2025, "month": 3, "carrier": "A", "airport": "X", "arr_flights": 10, "arr_del15": %d}'
    messages = [(0, 9, payload % 1), (1, 2, payload % 2), (1, 2, payload % 2)]
    data_dir = tables(
        flights=reports(("A", "X", 1, 30), ("A", "X", 1, None), ("A", "X", 2, 30)),
        history_csv=make_rows(
            "month arr_flights arr_del15",
            *csv_rows,
            year="2025",
            carrier=" A",
            airport="X",
        ),
        delay_messages=make_rows(
            "shard shard_offset payload", *messages, sent_at=at(-999)
        ),
    )
    assert_same_rows(
        history_stream_merge(spark, data_dir).drop("carrier", "airport", "year"),
        [
            (1, "landed", 100, 0, 0.0, 2),
            (2, "history", 50, 6, 0.12, 3),
            (3, "stream", 10, 2, 0.2, 3),
        ],
    )


def test_prediction_lookup_finds_entry_up_to_and_including_deletion_time(spark, tables):
    lookups = [
        (1, "a", at(5)),
        (1, "a", at(5)),
        (2, "a", at(6)),
        (3, None, at()),
        (4, "B", at()),
        (5, "b", at()),
    ]
    api_calls = calls(
        *((n, "get_prediction", *rest) for n, *rest in lookups),
        (9, "delete_prediction", "a", at(5)),
    )
    data_dir = tables(
        api_calls=api_calls,
        prediction_log=make_rows("request_id prediction", ("a", 0.5), ("b", None)),
    )
    assert_same_rows(
        prediction_lookup(spark, data_dir).select("call_id", "found", "prediction"),
        [
            (1, True, 0.5),
            (2, False, None),
            (3, False, None),
            (4, False, None),
            (5, True, None),
        ],
    )


def test_request_validation_and_batch_summary_at_boundary_values(spark, tables):
    requests = make_rows(
        "request_id item_index carrier year month",
        ("first", 0, "A", 2000, 1),
        ("last", 2, "A", 2050, 12),
        ("null", 1, None, 2051, 0),
        ("empty", 1, "", 2025, 1),
        batch_id="mixed",
        airport="X",
    )
    for size in (100, 101):
        items = ((f"{size}-{n}", n) for n in range(size))
        requests += make_rows(
            "request_id item_index", *items, **ROUTE_MONTH, batch_id=str(size)
        )
    data_dir = tables(prediction_requests=requests, flights=reports(("A", "X", 1, 10)))
    assert_same_rows(
        request_validation(spark, data_dir).filter("request_id NOT RLIKE '-[1-9]'"),
        [
            ("first", True, [], []),
            ("last", True, [], []),
            ("null", False, ["carrier", "month", "year"], []),
            ("empty", True, [], ["empty_carrier"]),
            ("100-0", True, [], []),
            ("101-0", True, [], ["oversized_batch"]),
        ],
    )
    failures = [
        {"item_index": 1, "request_id": "empty", "reason": "no_features"},
        {"item_index": 1, "request_id": "null", "reason": "invalid"},
    ]
    assert_same_rows(
        batch_request_summary(spark, data_dir),
        [
            ("mixed", 4, 2, 2, 1, 1, failures),
            ("100", 100, 100, 0, 0, 0, []),
            ("101", 101, 101, 0, 0, 0, []),
        ],
    )


def test_baseline_forecasts_recursively(spark, tables):
    flights = reports(
        ("A", "X", 11, None),
        ("A", "X", 12, 40),
        ("B", "Y", 12, 300),
        ("C", "Z", 11, 10),
    )
    data_dir = tables(flights=flights)
    # January: 0.6 * 0.4 + 0.4 * 0.2. February: 0.6 * 0.32 + 0.4 * 0.24. Route B is clamped, and C is inactive.
    assert_same_rows(
        baseline_roll_forward(spark, data_dir)
        .filter("month <= 2")
        .select("carrier", "month", "forecast_rate"),
        [("A", 1, 0.32), ("A", 2, 0.288), ("B", 1, 1.0), ("B", 2, 1.0)],
    )


def test_baseline_backtest_computes_one_month_ahead_errors(spark, tables):
    flights = reports(
        ("A", "X", 1, None), ("A", "X", 2, 40), ("A", "X", 4, 2), ("B", "Y", 1, 50)
    )
    # Forecasts 0 and 0.32 have absolute errors of 0.4 and 0.3. Both actual rates are 0.19 from their mean.
    expected = (2025, 2, 0.35, 0.125**0.5, 1 - 0.25 / (2 * 0.19**2))
    assert_same_rows(baseline_backtest(spark, tables(flights=flights)), [expected])


def test_row_lags_cross_routes_and_leak_future_months(spark, tables):
    flights = reports(
        ("A", "X", 12, 10),
        ("A", "Y", 1, None),
        ("A", "Y", 2, 20),
        ("A", "Y", 3, 30),
        ("A", "Z", 1, 5),
    )
    lags_df = notebook_lag_features(
        spark, tables(flights=flights + reports(("a", "Y", 1, 7)))
    )
    lag_columns = [
        "pair_lag1",
        "airport_lag1",
        "carrier_lag1",
        "carrier_lag3_mean",
        "carrier_expanding_mean",
    ]
    assert_same_rows(
        lags_df.filter("month = 1").select("carrier", "airport", *lag_columns),
        [
            ("A", "Y", None, None, 0.1, 0.1, 0.1),
            ("A", "Z", None, None, 0.3, 0.5 / 3, 0.15),
            ("a", "Y", None, 0.3, None, None, None),
        ],
    )


def test_run_comparison_gives_ties_half_credit_and_reports_missing_class_as_error(
    spark, tables
):
    val = [
        ("1_2_a_b", "val", *row)
        for row in [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.0), (None, 0.9), (0, 1.1)]
    ]
    test = [("1_2_a_b", "test", 0, 0.9), ("1_2_a_b", "test", 1, 0.1)]
    assert_same_rows(
        run_comparison(
            spark,
            tables(model_scores=make_score_rows(*val, *test, ("z_1", "val", 1, 0.5))),
        ),
        [
            ("1_2_a_b", "a_b", False, "ok", 0.875, 5 / 6, 0.0, 0.5),
            ("z_1", None, True, "error", *[None] * 4),
        ],
    )


def test_score_equal_to_cutoff_is_classified_positive(spark, tables):
    rows = [
        ("r", "val", *row)
        for row in [(1, 0.52), (1, 0.52), (1, 0.5199), (0, 0.52), (0, None)]
    ]
    assert_same_rows(
        class_report(spark, tables(model_scores=make_score_rows(*rows))).drop(
            "run_id", "split"
        ),
        [
            (0, 1, 0, 1, 0.0, 25.0, 0.0, 0.0, 0.0),
            (1, 3, 1, 2, 25.0, 50.0, 2 / 3, 2 / 3, 2 / 3),
        ],
    )


def test_latest_run_uses_parsed_timestamp_and_registration_is_idempotent(
    spark, tables, tmp_path
):
    registry_path = f"{tmp_path}/runs"
    for run_ids in (
        ["20240229_235959_a", "20250229_000000_a", "zzz"],
        ["20240229_235959_b", "20230101_000000", "zzz"],
    ):
        data_dir = tables(
            model_scores=make_score_rows(
                *((run_id, "train", 1, 0.5) for run_id in run_ids)
            )
        )
        registry_df = register_runs(
            spark, f"{data_dir}/model_scores.parquet", registry_path
        )
    assert_same_rows(
        registry_df.select("place", "run_id", "is_latest", "train_rows", "val_rows"),
        [
            (1, "20240229_235959_b", True, 1, 0),
            (2, "20240229_235959_a", False, 1, 0),
            (3, "20230101_000000", False, 1, 0),
            (4, "zzz", False, 1, 0),
            (5, "20250229_000000_a", False, 1, 0),
        ],
    )
    latest_df = show_latest_run(spark, registry_path).select("backend", "trained_at")
    assert_same_rows(latest_df, [("b", datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC))])


def test_forecast_error_uses_latest_forecast_and_breaks_ties_by_highest_rate(
    spark, tables
):
    forecast_rows = forecasts(
        "month predicted_delay_rate created_at model_version",
        *[
            (1, 0.9, at(-1)),
            (1, 0.1),
            (1, 0.3),
            (2, 0.0),
            (3, 0.5),
            (3, 0.5, at(), "v2"),
        ],
    )
    data_dir = tables(
        ml_predictions=forecast_rows,
        flights=reports(("A", "X", 1, None), ("A", "X", 2, 40)),
    )
    assert_same_rows(
        forecast_error(spark, data_dir),
        [
            ("v1", 2025, 3, 2, 0.35, 0.125**0.5, 1 - 0.25 / 0.08),
            ("v2", 2025, 1, 0, None, None, None),
        ],
    )


def test_compaction_keeps_whole_rows_and_reports_read_compacted_table(
    spark, tables, tmp_path
):
    forecast_rows = forecasts(
        "predicted_delay_rate risk_score created_at origin_airport",
        *[
            (0.9, 0.9, at(-1)),
            (0.2, 0.8),
            (0.3, 0.1),
            (0.3, 0.2),
            (0.3, 0.2),
            (0.5, 0.5, at(), "x"),
        ],
    )
    data_dir = tables(ml_predictions=forecast_rows)
    columns = ["origin_airport", "predicted_delay_rate", "risk_score"]
    compacted_df = forecast_compaction(spark, data_dir).select(*columns, "versions")
    assert_same_rows(compacted_df, [("X", 0.3, 0.2, 5), ("x", 0.5, 0.5, 1)])

    compact_forecasts(
        spark, f"{data_dir}/ml_predictions.parquet", f"{tmp_path}/lake/forecasts"
    )
    report_df = run_report(
        spark, "forecast_search", f"{tmp_path}/lake", wanted=ReportFilter(airport="x")
    )
    assert_same_rows(report_df.select(*columns), [("x", 0.5, 0.5)])


def test_alert_status_reflects_latest_api_call(spark, tables):
    alerts = make_rows(
        "id status created_at severity acknowledged_at",
        *((f"n{n}", "active", at(n // 2)) for n in range(6)),
        ("tied", "active", at(9)),
        ("seen", "resolved", at(8), "low", at(-5)),
        ("done", "resolved", at(9)),
        ("odd", "muted", at(), "HIGH"),
        alert_type="delay",
        severity="low",
    )
    api_calls = calls(
        (2, "resolve_alert", "tied", at(1)),
        (1, "acknowledge_alert", "tied", at(1)),
        (3, "acknowledge_alert", "seen", at(2)),
        (4, "resolve_alert", None, at()),
        (5, "get_prediction", "n5", at()),
    )
    data_dir = tables(alerts=alerts, api_calls=api_calls)
    assert_same_rows(
        alert_stats(spark, data_dir),
        [(10, 6, 1, 2, {"HIGH": 1, "low": 9}, {"delay": 10})],
    )
    expected_active = [
        (rank, 6, alert_id)
        for rank, alert_id in enumerate(["n4", "n5", "n2", "n3", "n0"], 1)
    ]
    assert_same_rows(
        active_alerts(spark, data_dir).select("place", "matching", "id"),
        expected_active,
    )
    assert_same_rows(
        alert_list(spark, data_dir)
        .filter("status != 'active'")
        .select("status", "place", "id", "acknowledged_at"),
        [
            ("resolved", 1, "done", None),
            ("resolved", 2, "tied", at(1)),
            ("acknowledged", 1, "seen", at(-5)),
            ("muted", 1, "odd", None),
        ],
    )
    resolved_df = show_alerts(
        spark,
        f"{data_dir}/alerts.parquet",
        f"{data_dir}/api_calls.parquet",
        status="resolved",
    )
    assert [row.id for row in resolved_df.collect()] == ["done", "tied"]


def test_digest_counts_alerts_at_or_above_cutoff_and_lists_top_ten_routes(
    spark, tables
):
    rates = [
        ("Z", 0.85),
        ("B", 0.2),
        ("A", 0.2),
        *((f"c{n}", 0.1999) for n in range(9)),
    ]
    forecast_rows = forecasts(
        "carrier predicted_delay_rate year",
        *((*row, 2026) for row in rates),
        ("Y", 0.99, 2025),
    )
    (digest,) = alert_digest(spark, tables(ml_predictions=forecast_rows)).collect()
    assert (digest.routes, digest.alerts, digest.riskiest[0].alert_level) == (
        12,
        3,
        "critical",
    )
    assert [route.carrier for route in digest.riskiest] == [
        "Z",
        "A",
        "B",
        *(f"c{n}" for n in range(7)),
    ]


def test_drift_evaluates_only_predictions_with_actuals(spark, tables):
    # The only positive scores 0.52. Three negatives score lower, one ties and one scores higher, so ROC AUC is 0.7.
    predictions = [
        (2, 0.52),
        (1, 0.0),
        (1, 0.1),
        (1, 0.1),
        (1, 0.52),
        (1, 1.0),
        (3, 0.5),
        (1, None),
        (3, 0.5, "v2"),
    ]
    log_rows = make_rows(
        "request_id month prediction model_version",
        *((str(n), *row) for n, row in enumerate(predictions)),
        **ROUTE_MONTH,
    )
    data_dir = tables(
        prediction_log=log_rows, flights=reports(("A", "X", 1, 20), ("A", "X", 2, 21))
    )
    assert_same_rows(
        served_prediction_drift(spark, data_dir),
        [
            ("", 2025, 7, 6, 1, 4 / 6, 1 / 3, 1.0, 0.7, False),
            ("v2", 2025, 1, 0, 0, *[None] * 5),
        ],
    )
