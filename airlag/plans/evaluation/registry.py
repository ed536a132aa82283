"""Maintain a registry of training runs and look up the latest run by training time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.running import with_row_number
from airlag.plans.evaluation.curves import HELD_OUT_AUC_METRICS, runs_side_by_side
from airlag.plans.evaluation.cutoffs import recall_first_cutoff
from airlag.plans.evaluation.scores import filter_valid_scores
from airlag.sources.datasets import read_path, table_path
from airlag.sources.tables import VersionedTable
from airlag.sources.workspace import new_scratch_path

_SPLIT_SIZES = {f"{split}_rows": split for split in ("train", "val", "test")}
_CUTOFF_COLUMNS = ["policy", "cutoff", "test_recall", "test_precision", "test_f1"]
_RUN_TIMESTAMP_PATTERN = r"^(?!0000)(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)([0-5]\d)"


def _trained_at() -> Column:
    parts = (
        F.regexp_extract("run_id", _RUN_TIMESTAMP_PATTERN, group).try_cast("int")
        for group in range(1, 7)
    )
    return F.try_make_timestamp(*parts, F.lit("UTC")).alias("trained_at")


def _newest_first() -> list[Column]:
    return [F.desc_nulls_last("trained_at"), F.desc("run_id")]


def describe_runs(scores: DataFrame) -> DataFrame:
    """Return one row per run with its training time (parsed from the run ID), split sizes, metrics and cutoff."""
    valid_scores = filter_valid_scores(scores)
    count_aggs = (
        F.count_if(F.col("split") == split).alias(name)
        for name, split in _SPLIT_SIZES.items()
    )
    return (
        runs_side_by_side(scores)
        .join(valid_scores.groupBy("run_id").agg(*count_aggs), "run_id", "left")
        .join(recall_first_cutoff(valid_scores), "run_id", "left")
        .select(
            "run_id",
            "backend",
            _trained_at(),
            *_SPLIT_SIZES,
            *HELD_OUT_AUC_METRICS,
            *_CUTOFF_COLUMNS,
        )
        .fillna(0, list(_SPLIT_SIZES))
    )


def register_runs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Upsert the runs from a scores table into the registry, and return all runs ranked newest first."""
    table = VersionedTable(spark, target)
    table.upsert(describe_runs(read_path(spark, source)), ["run_id"])
    runs = table.read()
    is_latest = ((F.col("place") == 1) & F.col("trained_at").isNotNull()).alias(
        "is_latest"
    )
    ranked = with_row_number(runs, [], _newest_first())
    return ranked.select(
        *runs.columns[:3], F.col("place").cast("int"), is_latest, *runs.columns[3:]
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently trained run, or an empty DataFrame if no run has a training time."""
    return (
        runs.filter(F.col("trained_at").isNotNull()).orderBy(*_newest_first()).limit(1)
    )


def show_latest_run(spark: SparkSession, source: str) -> DataFrame:
    """Show the most recently trained run from a registry table or the nightly cycle's run metadata."""
    return latest_run(read_path(spark, source))


def run_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all scored runs and return the stored registry with the latest run flagged."""
    return register_runs(
        spark,
        table_path(data_dir, "model_scores"),
        new_scratch_path(spark, "run-registry"),
    )
