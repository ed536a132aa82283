"""Read scored examples and compute their predicted probability distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.histogram import histogram
from airlag.sources.datasets import read_table

RUN_SPLIT = ["run_id", "split"]


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep examples with a binary label and a probability in [0, 1]."""
    return scores.filter(
        F.col("label").isin(0, 1) & F.col("probability").between(0.0, 1.0)
    )


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count `positives` and `negatives`."""
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def compute_probability_histogram(scores: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(
        scores, [*RUN_SPLIT, "label"], "probability", bins, {"examples": F.lit(1)}
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin probability histogram per run, split and true label to show class separation."""
    return compute_probability_histogram(read_scores(spark, data_dir))
