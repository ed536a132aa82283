from dataclasses import astuple

from airlag.plans.medallion.bronze import append_new_rows, bronze_table, sync_bronze
from airlag.plans.medallion.gold_bi import compute_route_trends
from airlag.plans.medallion.refresh import refresh, refresh_layers
from airlag.plans.medallion.silver import clean_reports, merge_into_silver, silver_table
from tests.comparison import assert_same_rows
from tests.made_up import at, flights


def test_deduplication_keeps_latest_valid_report(spark):
    reports = [
        {"arr_del15": 1},
        {"arr_del15": None, "ingestion_timestamp": at(0)},
        {"arr_flights": 0},
    ]
    silver_df = clean_reports(flights(spark, reports))
    assert_same_rows(
        silver_df.select("bronze_id", "arr_del15", "delay_rate", "data_quality_score"),
        [(1, 0, 0.0, 0.5)],
    )


def test_bronze_is_written_only_when_source_has_grown(spark, tmp_path):
    bronze = bronze_table(spark, str(tmp_path))
    results = [
        astuple(sync_bronze(flights(spark, [{}] * count), bronze, "landing"))
        for count in (0, 2, 2, 1)
    ]
    assert results == [
        (0, 0, False, 0, 0),
        (2, 0, True, 2, 200),
        (2, 2, False, 2, 200),
        (1, 2, False, 2, 200),
    ]
    assert (bronze.version(), bronze.read().first().source_file) == (1, "landing")


def test_incremental_sync_appends_only_new_rows_including_late_arrivals(
    spark, tmp_path
):
    bronze = bronze_table(spark, str(tmp_path))
    landing_df = flights(spark, [{}] * 4)
    sources = {
        "first": landing_df.filter("row_id IN (1, 3)"),
        "second": landing_df,
        "third": landing_df.filter("row_id > 0"),
    }
    results = [
        astuple(append_new_rows(source_df, bronze, name))
        for name, source_df in sources.items()
    ]
    assert (results, bronze.version()) == ([(2, 2, 2), (4, 2, 4), (3, 0, 4)], 2)
    assert_same_rows(
        bronze.read().select("row_id", "source_file"),
        list(enumerate(["second", "first"] * 2)),
    )


def test_merge_matches_full_rebuild_and_is_idempotent(spark, tmp_path, as_if_large):
    stale_report = {"month": 2, "arr_del15": 99, "ingestion_timestamp": at(-5)}
    landing_df = flights(
        spark, [{}, {"month": 2}, {"arr_del15": 30}, stale_report, {"year": 2021}]
    )
    silver = silver_table(spark, str(tmp_path))
    silver.replace(clean_reports(landing_df.filter("row_id < 2")))

    merged_df = merge_into_silver(landing_df.filter("row_id >= 2"), silver)
    assert_same_rows(
        merged_df.select("bronze_id", "outcome", "previous_delay_rate"),
        [(2, "updated", 0.1), (1, "unchanged", 0.1), (4, "inserted", None)],
    )
    assert {
        row.outcome
        for row in merge_into_silver(landing_df.filter("row_id >= 2"), silver).collect()
    } == {"unchanged"}
    assert_same_rows(silver.read(), clean_reports(landing_df))


def test_merge_updates_redelivered_rows_with_same_ids(spark, tmp_path):
    silver = silver_table(spark, str(tmp_path))
    silver.replace(clean_reports(flights(spark, [{}])))
    assert (
        merge_into_silver(flights(spark, [{"ingestion_timestamp": at(60)}]), silver)
        .first()
        .outcome
        == "updated"
    )


def test_silver_only_refresh_can_be_followed_by_full_refresh(spark, tmp_path):
    source = f"{tmp_path}/landing"
    target = tmp_path / "layers"
    flights(spark, [{}, {}, {"year": 2021}, {"month": 13}]).write.parquet(source)

    silver_result = refresh_layers(spark, source, str(target), silver_only=True)
    assert (silver_result.rejected_rows, silver_result.rejected_share) == (2, 0.5)
    assert sorted(path.name for path in target.iterdir()) == ["bronze", "silver"]
    assert sorted(path.name for path in target.glob("silver/*/year=*")) == [
        "year=2020",
        "year=2021",
    ]

    row_counts = dict(
        refresh(spark, source, str(target)).select("layer", "row_count").collect()
    )
    assert row_counts == {"bronze": 4, "silver": 2, "gold_bi": 2, "gold_ml": 2}


def test_trend_changes_are_null_when_comparison_month_is_missing(spark):
    reports = [
        {"month": 1},
        {"month": 3},
        {"month": 12, "arr_flights": 90},
        {"year": 2021, "arr_flights": 130},
    ]
    trends_df = compute_route_trends(clean_reports(flights(spark, reports))).orderBy(
        "year", "month"
    )
    changes = [
        (row.flights_mom_change, row.flights_yoy_change) for row in trends_df.collect()
    ]
    assert changes == [(None, None), (None, None), (None, None), (40, 30)]
