"""Exact ROC and precision-recall curves, AUC metrics and run comparisons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.running import with_running_totals
from airlag.plans.evaluation.scores import (
    RUN_SPLIT,
    class_count_aggs,
    read_scores,
    filter_valid_scores,
)
from airlag.sources.csv_files import write_csv
from airlag.sources.datasets import read_path, table_path
from airlag.sources.workspace import materialize, new_scratch_path

HELD_OUT_AUC_METRICS = {
    f"{split}_{metric}": (split, metric)
    for split in ("val", "test")
    for metric in ("roc_auc", "pr_auc")
}


def _counts_by_threshold(scores_df: DataFrame) -> DataFrame:
    """Count each class at each threshold, above it and in total, and add `tp`, `fp` and `precision`."""
    counts_df = scores_df.groupBy(
        *RUN_SPLIT, F.col("probability").alias("threshold")
    ).agg(*class_count_aggs())
    tp, fp = (
        F.col(f"{name}_before") + F.col(name) for name in ("positives", "negatives")
    )
    return with_running_totals(
        counts_df, RUN_SPLIT, [F.desc("threshold")], ["positives", "negatives"]
    ).withColumns({"tp": tp, "fp": fp, "precision": tp / (tp + fp)})


def compute_curves(scores_df: DataFrame) -> DataFrame:
    """Return one ROC and precision-recall point per run, split and distinct probability."""
    return _counts_by_threshold(scores_df).select(
        *RUN_SPLIT,
        "threshold",
        "tp",
        "fp",
        F.try_divide("tp", "positives_total").alias("tpr"),
        F.try_divide("fp", "negatives_total").alias("fpr"),
        "precision",
    )


def roc_auc() -> Column:
    """Return an aggregate for ROC-AUC: the probability that a positive scores higher than a negative.

    Expects class counts by descending score, where `positives_before` counts the positives with a
    higher score. Ties count as half.
    """
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("positives_before") + F.col("positives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def ranking_quality(scores_df: DataFrame) -> DataFrame:
    """Compute sample counts, ROC-AUC and average precision per run and split. The AUCs require both classes."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    average_precision = F.try_divide(
        F.sum(F.col("positives") * F.col("precision")), positives
    )
    return (
        _counts_by_threshold(scores_df)
        .groupBy(*RUN_SPLIT)
        .agg(
            (positives + negatives).alias("n_samples"),
            positives.alias("positives"),
            (positives / (positives + negatives)).alias("positive_rate"),
            roc_auc().alias("roc_auc"),
            F.when(negatives > 0, average_precision).alias("pr_auc"),
        )
    )


def runs_side_by_side(scores_df: DataFrame) -> DataFrame:
    """Return one row per run with its held-out AUC metrics; `status` is 'error' if any can't be computed.

    Run IDs have the format `<date>_<time>_<backend>`, so the maximum ID is the latest run.
    """
    held_out_df = filter_valid_scores(scores_df).filter(
        F.col("split").isin("val", "test")
    )
    metric_aggs = (
        F.max(F.when(F.col("split") == split, F.col(metric))).alias(name)
        for name, (split, metric) in HELD_OUT_AUC_METRICS.items()
    )
    metrics_df = ranking_quality(held_out_df).groupBy("run_id").agg(*metric_aggs)
    runs_df = scores_df.select("run_id").distinct()
    has_missing_metric = F.greatest(
        *(F.col(name).isNull() for name in HELD_OUT_AUC_METRICS)
    )
    return runs_df.join(metrics_df, "run_id", "left").select(
        "run_id",
        F.get(F.split("run_id", "_", 3), 2).alias("backend"),
        (F.col("run_id") == runs_df.agg(F.max("run_id")).scalar()).alias("is_latest"),
        F.when(has_missing_metric, "error").otherwise("ok").alias("status"),
        *HELD_OUT_AUC_METRICS,
    )


def compare_runs(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compare the runs in a table of scored examples, and write the comparison as CSV."""
    comparison_df = materialize(runs_side_by_side(read_path(spark, source)))
    write_csv(comparison_df.orderBy("run_id"), target)
    return comparison_df


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact ROC-AUC and average precision for every run and split."""
    return ranking_quality(read_scores(spark, data_dir))


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC and precision-recall curves for every run and split."""
    return compute_curves(read_scores(spark, data_dir))


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored training runs and flag the latest one."""
    return compare_runs(
        spark,
        table_path(data_dir, "model_scores"),
        new_scratch_path(spark, "run-comparison"),
    )
