"""Approximate ROC-AUC over a stream of scored examples, using a histogram instead of storing each example."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlag.plans.evaluation.curves import roc_auc
from airlag.plans.evaluation.scores import (
    RUN_SPLIT,
    class_count_aggs,
    filter_valid_scores,
)
from airlag.sources.datasets import stream_table
from airlag.streaming.runner import LiveView

# Scores in the same bin (about 0.00006 wide) are treated as ties.
SCORE_BINS = 2**14


def _count_by_score_bin(scores: DataFrame) -> DataFrame:
    score_bin = F.floor(F.col("probability") * SCORE_BINS).alias("bin")
    return (
        filter_valid_scores(scores)
        .groupBy(*RUN_SPLIT, score_bin)
        .agg(*class_count_aggs())
    )


def _compute_roc_auc(bins: DataFrame) -> DataFrame:
    window = Window.partitionBy(*RUN_SPLIT).orderBy(F.desc("bin"))
    return (
        bins.withColumn(
            "positives_before", F.sum("positives").over(window) - F.col("positives")
        )
        .groupBy(*RUN_SPLIT)
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("n_samples"),
            F.sum("positives").alias("positives"),
            roc_auc().alias("roc_auc"),
        )
    )


RANKING_QUALITY = LiveView(_count_by_score_bin, _compute_roc_auc)


def score_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts and approximate ROC-AUC for each run and split."""
    return RANKING_QUALITY.drain(stream_table(spark, data_dir, "model_scores"))
