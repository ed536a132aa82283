"""Test that streaming results match a single clean run after out-of-order input, restarts and batch replays."""

import pyarrow.parquet as pq
import pytest

from airlag import portable_sql
from airlag.plans.medallion.gold_bi import build_reporting_table
from airlag.plans.medallion.refresh import refresh_layers
from airlag.plans.medallion.silver import clean_reports
from airlag.schema import ROUTE_MONTH
from airlag.sources.datasets import BATCH_BYTES_SETTING, read_path
from airlag.sources.tables import VersionedTable
from airlag.streaming.alert_state import maintain_alerts
from airlag.streaming.ingest import ingest_messages
from airlag.streaming.layers import build_gold_overview, maintain_layers
from airlag.streaming.silver import maintain_silver
from airlag.streaming.views import VIEWS, publish_view
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.conftest import configured
from tests.made_up import MESSAGE_SCHEMA, EdgeCaseTables, at, make_df, write_tables
from tests.restarts import run_with_crash_and_restart

VIEW_INPUTS = {
    **dict.fromkeys(
        ["headline", "monthly-volume", "busiest-carriers", "yearly-coverage"], "flights"
    ),
    **dict.fromkeys(["throughput", "last-hour", "health"], "delay_messages"),
    "ranking-quality": "model_scores",
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, sample_dir):
    return write_tables(
        tmp_path_factory.mktemp("odd"), sample_dir, EdgeCaseTables(seed=2)
    )


def assert_stored_matches_sql(spark, path, query_name, data_dir):
    columns, expected = run_sql(portable_sql.load(query_name), data_dir)
    assert_same_rows(read_path(spark, path).select(*columns), expected)


def test_ingest_writes_landing_and_quarantine(spark, odd_dir, tmp_path):
    source = tmp_path / "log"
    landing = f"{tmp_path}/landing"
    quarantine = f"{tmp_path}/quarantine"
    messages_path = f"{odd_dir}/delay_messages.parquet"
    run_with_crash_and_restart(
        messages_path,
        source,
        lambda: ingest_messages(spark, str(source), landing, quarantine),
    )
    assert_stored_matches_sql(spark, landing, "stream_ingest", odd_dir)
    assert_stored_matches_sql(spark, quarantine, "stream_quarantine", odd_dir)

    columns = [*ROUTE_MONTH, "arr_flights", "arr_del15"]
    _, expected = run_sql(
        f"SELECT {', '.join(columns)} FROM ({portable_sql.load('stream_silver_upsert')})",
        odd_dir,
    )
    assert_same_rows(
        clean_reports(read_path(spark, landing)).select(*columns), expected
    )

    publish_view(spark, "headline", landing, f"{tmp_path}/view").awaitTermination()
    assert (
        read_path(spark, f"{tmp_path}/view").first().records
        == read_path(spark, landing).count()
    )


def test_silver_upsert_matches_sql_after_restart(spark, odd_dir, tmp_path):
    source = tmp_path / "log"
    target = f"{tmp_path}/silver"
    run_with_crash_and_restart(
        f"{odd_dir}/delay_messages.parquet",
        source,
        lambda: maintain_silver(spark, str(source), target),
    )
    assert_stored_matches_sql(spark, target, "stream_silver_upsert", odd_dir)


def test_medallion_layers_are_consistent_after_restart(spark, odd_dir, tmp_path):
    source = tmp_path / "log"
    layers_dir = f"{tmp_path}/layers"
    initial_row_count = refresh_layers(
        spark, f"{odd_dir}/flights.parquet", layers_dir
    ).sync.rows_after
    run_with_crash_and_restart(
        f"{odd_dir}/delay_messages.parquet",
        source,
        lambda: maintain_layers(spark, str(source), layers_dir),
    )
    assert_matches_sql(
        build_gold_overview(spark, layers_dir),
        portable_sql.load("stream_gold_refresh"),
        odd_dir,
    )
    assert_stored_matches_sql(
        spark, f"{layers_dir}/quarantine", "stream_quarantine", odd_dir
    )
    _, accepted_rows = run_sql(portable_sql.load("stream_ingest"), odd_dir)
    assert read_path(spark, f"{layers_dir}/bronze").count() == initial_row_count + len(
        accepted_rows
    )
    stored_df = read_path(spark, f"{layers_dir}/gold_bi")
    rebuilt_df = build_reporting_table(read_path(spark, f"{layers_dir}/silver"))
    assert_same_rows(
        *(df.drop("created_at", "updated_at") for df in (stored_df, rebuilt_df))
    )


def test_alert_state_matches_sql_after_restart(spark, odd_dir, tmp_path):
    source = tmp_path / "calls"
    alerts_path = f"{odd_dir}/alerts.parquet"
    target = f"{tmp_path}/alerts"
    run_with_crash_and_restart(
        f"{odd_dir}/api_calls.parquet",
        source,
        lambda: maintain_alerts(spark, str(source), alerts_path, target),
    )
    assert_stored_matches_sql(spark, target, "alert_state_merge", odd_dir)


@pytest.mark.parametrize("view", VIEWS)
def test_streaming_view_matches_batch_after_restart(spark, odd_dir, tmp_path, view):
    input_path = f"{odd_dir}/{VIEW_INPUTS[view]}.parquet"
    source = tmp_path / "rows"
    target = f"{tmp_path}/view"
    run_with_crash_and_restart(
        input_path, source, lambda: publish_view(spark, view, str(source), target)
    )
    assert_same_rows(
        read_path(spark, target), VIEWS[view][0].of_batch(read_path(spark, input_path))
    )


def test_late_message_rewrites_only_affected_day_partition(spark, tmp_path):
    source = f"{tmp_path}/log"
    target = f"{tmp_path}/view"
    files_by_version = []
    for days in (range(20), [3]):
        make_df(
            spark, [(0, day, at(1440 * day), b"") for day in days], MESSAGE_SCHEMA
        ).write.parquet(source, "append")
        publish_view(spark, "throughput", source, target).awaitTermination()
        files_by_version.append(set(read_path(spark, target).inputFiles()))
    assert_same_rows(
        spark.read.parquet(*files_by_version[1] - files_by_version[0]),
        [(at(1440 * 3), 2)],
    )
    assert read_path(spark, target).count() == 20


def test_backlog_is_committed_in_multiple_micro_batches(spark, odd_dir, tmp_path):
    read_path(spark, f"{odd_dir}/flights.parquet").repartition(3).write.parquet(
        f"{tmp_path}/rows"
    )
    with configured(spark, {BATCH_BYTES_SETTING: "1"}):
        publish_view(
            spark, "headline", f"{tmp_path}/rows", f"{tmp_path}/view"
        ).awaitTermination()
    assert VersionedTable(spark, f"{tmp_path}/view").version() == 3


def test_running_query_updates_view_from_new_files(spark, odd_dir, tmp_path):
    flights = pq.read_table(f"{odd_dir}/flights.parquet")
    source = tmp_path / "rows"
    source.mkdir()
    pq.write_table(flights[:10], source / "first.parquet")
    query = publish_view(
        spark, "headline", str(source), f"{tmp_path}/view", interval=0.2
    )
    try:
        query.processAllAvailable()
        assert read_path(spark, f"{tmp_path}/view").first().records == 10
        pq.write_table(flights[10:25], source / "_unfinished")
        (source / "_unfinished").rename(source / "second.parquet")
        query.processAllAvailable()
        assert read_path(spark, f"{tmp_path}/view").first().records == 25
    finally:
        query.stop()
