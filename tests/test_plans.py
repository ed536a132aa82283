"""Regression tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from airlag.plans.evaluation.cutoffs import threshold_sweep
from airlag.plans.ingest.audit import load_audit_totals
from airlag.plans.medallion.gold_bi import gold_bi_trends, build_reporting_table
from airlag.plans.medallion.gold_ml import gold_features
from airlag.plans.medallion.silver import silver_refresh
from airlag.plans.reports.adjustments import calibrated_counts, cause_minutes_apportion
from airlag.plans.reports.cost import delay_cost_report
from airlag.plans.reports.delay_patterns import yearly_delay_trend
from airlag.plans.reports.forecast_alerts import alert_level_distribution
from airlag.plans.serving.feature_store import (
    feature_store_publish,
    prune_to_requested_airports,
)
from airlag.plans.serving.prediction_log import logged_feature_vectors
from airlag.sources.datasets import read_table
from airlag.streaming.silver import extract_silver_candidates
from tests.conftest import configured
from tests.made_up import make_df


def get_executed_plan(df) -> str:
    with configured(df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_yearly_trend_deduplicates_before_shuffle_and_prunes_columns(spark, sample_dir):
    plan = get_executed_plan(yearly_delay_trend(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan.rpartition("Exchange")[2])
    assert "GreaterThan(arr_flights,0)" in plan
    dedup_columns = {
        "carrier",
        "airport",
        "year",
        "month",
        "ingestion_timestamp",
        "row_id",
    }
    assert get_scanned_columns(plan) == dedup_columns | {"arr_flights", "arr_del15"}


def test_forecast_report_pushes_down_year_filter_and_prunes_columns(spark, sample_dir):
    plan = get_executed_plan(alert_level_distribution(spark, sample_dir))
    assert "EqualTo(year,2026)" in plan
    assert get_scanned_columns(plan) == {
        "carrier",
        "origin_airport",
        "year",
        "month",
        "created_at",
        "predicted_delay_rate",
    }


def test_gold_features_scan_and_shuffle_silver_once(spark, sample_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(gold_features(silver_refresh(spark, sample_dir)))
    assert re.findall(r"Exchange (\w+\(\w+)", plan) == [
        "hashpartitioning(airport",
        "HashedRelationBroadcastMode(List",
    ]
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_skewed_carrier_month_is_distributed_across_partitions_without_broadcast(
    spark, as_if_large
):
    constants = {
        "carrier": "Q7X",
        "year": 2020,
        "month": 1,
        "arr_flights": 10,
        "arr_del15": 1,
        "delay_rate": 0.1,
    }
    silver_df = spark.range(800).select(F.col("id").cast("string").alias("airport"))
    gold_df = gold_features(
        silver_df.withColumns({name: F.lit(value) for name, value in constants.items()})
    )
    row_counts = [
        count
        for _, count in gold_df.groupBy(F.spark_partition_id())
        .agg(F.count("carrier_lag1"))
        .collect()
    ]
    assert sum(row_counts) == 800 and max(row_counts) < 400


@pytest.mark.parametrize(
    "query", [gold_bi_trends, delay_cost_report, load_audit_totals, threshold_sweep]
)
def test_input_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, sample_dir, as_if_large, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "query", [cause_minutes_apportion, calibrated_counts, logged_feature_vectors]
)
def test_row_level_jobs_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_executed_plan(query(spark, sample_dir))


def test_small_request_batch_pushes_down_airport_filter(spark, sample_dir):
    requests_df = make_df(spark, [("AAA",), ("BBB",), ("AAA",)], "airport string")
    plan = get_executed_plan(
        prune_to_requested_airports(
            feature_store_publish(spark, sample_dir), requests_df
        )
    )
    assert "PushedFilters: [In(airport, [AAA,BBB])]" in plan


def test_payload_is_decoded_once(spark, sample_dir):
    assert (
        get_executed_plan(
            extract_silver_candidates(read_table(spark, sample_dir, "delay_messages"))
        ).count("decode_payloads")
        == 1
    )


def test_ranks_and_trends_share_one_shuffle(spark, sample_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            build_reporting_table(silver_refresh(spark, sample_dir))
        )
    assert not re.search(
        r"Exchange hashpartitioning\((carrier#|airport#\d+, year)", plan
    )
