"""Production classifier that predicts whether a route-month is heavily delayed, trained on the gold features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.model_inputs import sample_weight
from airlag.plans.evaluation.cutoffs import ACCURACY_GRID, most_accurate_cutoff
from airlag.plans.features.splits import (
    FIRST_TRAINING_YEAR,
    collect_distinct_periods,
    plain_split,
)
from airlag.plans.medallion.gold_ml import gold_ml_features
from airlag.plans.models.classifier import (
    CutoffPolicy,
    TrainedClassifier,
    train_classifier,
)
from airlag.plans.models.learners import TreeSettings, prepare_training_data
from airlag.plans.models.runs import SavedRun, load_or_train, get_session_runs_dir
from airlag.schema import FEATURE_VERSION, MODEL_FEATURES, ORIGIN_MONTH, require_columns
from airlag.sources.datasets import read_path, table_path

MAX_ACCURACY_POLICY = CutoffPolicy(
    most_accurate_cutoff, fallback=ACCURACY_GRID[0] / 100, strict=False
)


def train_on_gold(
    gold: DataFrame, runs: str, settings: TreeSettings = TreeSettings()
) -> TrainedClassifier:
    """Train on a chronological train/validation/test split, tuning the cutoff for validation accuracy."""
    require_columns(
        gold.columns,
        [*ORIGIN_MONTH, *MODEL_FEATURES, "is_delayed"],
        "the gold feature table",
    )
    recent_df = gold.filter(F.col("year") >= FIRST_TRAINING_YEAR)
    examples_df = recent_df.withColumnsRenamed(
        {"origin_airport": "airport", "is_delayed": "label"}
    ).withColumns(
        {
            "split": plain_split(collect_distinct_periods(recent_df)),
            "weight": sample_weight("arr_flights", "sqrt_flights"),
        }
    )
    metadata = {"feature_version": FEATURE_VERSION}
    return train_classifier(
        prepare_training_data(examples_df, MODEL_FEATURES),
        runs,
        MAX_ACCURACY_POLICY,
        settings,
        notes=metadata,
    )


def train_production(
    spark: SparkSession, source: str, runs: str, settings: TreeSettings = TreeSettings()
) -> dict:
    """Train the production classifier on a gold feature table and save it as a new run."""
    return train_on_gold(read_path(spark, source), runs, settings).run.details


def rank_feature_importances(spark: SparkSession, run: SavedRun) -> DataFrame:
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(run.ranked_features(), 1)
    ]
    return spark.createDataFrame(rows, "feature string, importance double, place int")


def _get_runs_dir(spark: SparkSession, data_dir: str) -> str:
    return get_session_runs_dir(spark, "production", table_path(data_dir, "flights"))


def load_or_train_production_run(
    spark: SparkSession, data_dir: str, gold: DataFrame | None = None
) -> SavedRun:
    """Load this Spark application's production run for `data_dir`, training one if none exists.

    Pass `gold` if the features for `data_dir` are already materialized, to avoid recomputing them.
    """
    runs_dir = _get_runs_dir(spark, data_dir)

    def train() -> SavedRun:
        return train_on_gold(
            gold_ml_features(spark, data_dir) if gold is None else gold, runs_dir
        ).run

    return load_or_train(spark, runs_dir, train)


def train_production_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a production model, and return every example with its split and score."""
    classifier = train_on_gold(
        gold_ml_features(spark, data_dir), _get_runs_dir(spark, data_dir)
    )
    return classifier.scored.withColumnsRenamed(
        {"airport": "origin_airport", "label": "is_delayed"}
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the production model's features by their share of total gain."""
    return rank_feature_importances(
        spark, load_or_train_production_run(spark, data_dir)
    )
