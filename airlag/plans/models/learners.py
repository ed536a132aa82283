"""Fit Spark ML models on DataFrames with `split`, `label`, `weight` and feature columns."""

import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.functions.coercion import null_to_zero
from airlag.operators.boosting import MAX_DEPTH, Boosting
from airlag.operators.forest import Forest
from airlag.plans.features.training_set import (
    Medians,
    null_counts,
    compute_train_medians,
)
from airlag.plans.models.ensembles import Ensemble
from airlag.schema import ROUTE_MONTH, check_target_leakage
from airlag.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

HOLDOUT_INTERVAL = 10
LOGISTIC_L2 = 0.01
LARGE_TRAINING_SETTING = "spark.airlag.largeTrainingRows"
DEFAULT_LARGE_TRAINING_ROWS = 100_000


@dataclass(frozen=True)
class TreeSettings:
    """Size and regularization hyperparameters for a tree ensemble.

    Spark's trees have no penalty on leaf values, so a minimum leaf size is used instead: `min_leaf_rows`,
    or `forest_leaf_rows` for forests, which are already regularized by averaging. Rows are subsampled
    per partition, so `partitions` affects the fitted model; for large training sets it scales up with
    the row count. With `stop_early`, boosting holds out a tenth of the training rows and stops
    at the first tree that doesn't improve the loss on them.
    """

    trees: int = 600
    depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.9
    feature_share: float = 0.9
    seed: int = 42
    min_leaf_rows: int = 200
    forest_leaf_rows: int = 20
    partitions: int = 4
    stop_early: bool = False

    def shared_params(self) -> dict:
        return {
            "maxDepth": self.depth,
            "subsamplingRate": self.subsample,
            "seed": self.seed,
        }

    def forest_params(self) -> dict:
        return {
            **self.shared_params(),
            "numTrees": self.trees,
            "minInstancesPerNode": self.forest_leaf_rows,
        }

    def boosting_params(self) -> dict:
        return {
            **self.shared_params(),
            "maxIter": self.trees,
            "minInstancesPerNode": self.min_leaf_rows,
            "stepSize": self.learning_rate,
            "featureSubsetStrategy": str(float(self.feature_share)),
            **(
                {"validationIndicatorCol": "held_back", "validationTol": 1e-5}
                if self.stop_early
                else {}
            ),
        }

    def boosting(self, classify: bool) -> Boosting:
        rates = self.learning_rate, self.subsample, self.feature_share
        return Boosting(
            classify, self.trees, self.depth, *rates, self.min_leaf_rows, self.seed
        )

    def forest(self) -> Forest:
        return Forest(
            self.trees, self.depth, self.subsample, self.forest_leaf_rows, self.seed
        )


@dataclass(frozen=True)
class Backend:
    """An estimator factory and the model class used to load its saved models."""

    estimator: Callable[[TreeSettings], Estimator]
    model_type: type[Model]


CLASSIFIERS = {
    "boosted_trees": Backend(
        lambda settings: GBTClassifier(**settings.boosting_params()),
        GBTClassificationModel,
    ),
    "random_forest": Backend(
        lambda settings: RandomForestClassifier(**settings.forest_params()),
        RandomForestClassificationModel,
    ),
    "logistic_regression": Backend(
        lambda _: LogisticRegression(regParam=LOGISTIC_L2), LogisticRegressionModel
    ),
}
BACKENDS = {
    **CLASSIFIERS,
    "boosted_regression": Backend(
        lambda settings: GBTRegressor(**settings.boosting_params()), GBTRegressionModel
    ),
}
BOOSTED = ("boosted_trees", "boosted_regression")


@dataclass(frozen=True)
class TrainingData:
    """Materialized examples for all splits, with the train split's medians in feature vector order."""

    rows: DataFrame
    medians: Medians
    null_counts: dict[str, int]


def imputed_feature_array(medians: Medians) -> Column:
    """Build the feature array, imputing nulls with the train median, or 0 if there is none."""
    return F.array(
        *(
            F.coalesce(F.col(name).cast("double"), F.lit(median or 0.0))
            for name, median in medians.items()
        )
    )


@dataclass(frozen=True)
class Predictor:
    """A fitted model and the medians used to impute its features during training.

    A predictor freshly fitted on a large dataset also keeps its `ensemble` for vectorized batch scoring.
    """

    backend: str
    model: Model
    medians: Medians
    train_seconds: float
    ensemble: Ensemble | None = None

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the probability of label 1 or, for a regression, the predicted value."""
        if self.ensemble:
            return df.withColumn(
                output_col,
                null_to_zero(self.ensemble.score(imputed_feature_array(self.medians))),
            )
        scored_df = self.model.transform(
            df.withColumn(
                "features", array_to_vector(imputed_feature_array(self.medians))
            )
        )
        is_classifier = self.backend in CLASSIFIERS
        score = (
            null_to_zero(F.get(vector_to_array(F.col("probability")), 1))
            if is_classifier
            else F.col("prediction")
        )
        return scored_df.select(*df.columns, score.alias(output_col))

    def importances(self) -> dict[str, float]:
        """Return normalized gain-based feature importances, or an empty dict for non-tree models."""
        importances = getattr(self.model, "featureImportances", None)
        return (
            {}
            if importances is None
            else dict(zip(self.medians, importances.toArray().tolist()))
        )

    def branching_trees(self) -> int | None:
        """Return the number of trees with at least one split, or None for non-tree models."""
        trees = getattr(self.model, "trees", None)
        return None if trees is None else sum(tree.depth > 0 for tree in trees)


def prepare_training_data(examples: DataFrame, features: Sequence[str]) -> TrainingData:
    """Check features for target leakage, then compute null counts and train medians from materialized examples."""
    check_target_leakage(features)
    df = examples.select(
        *dict.fromkeys([*ROUTE_MONTH, "split", "label", "weight", *features])
    )
    data = TrainingData(
        df, compute_train_medians(df, features), null_counts(df, features)
    )
    log.info("nulls per feature: %s", data.null_counts)
    return data


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload the model to drop its training summary, whose session reference can break task serialization."""
    if not getattr(model, "hasSummary", False):
        return model
    model_dir = new_scratch_path(spark, "model")
    model.save(model_dir)
    return type(model).load(model_dir)


def fit(data: TrainingData, backend: str, settings: TreeSettings) -> Predictor:
    """Fit a model on the train split. Large splits use more partitions and, if supported, the binned tree trainer."""
    spark = data.rows.sparkSession
    train_df = data.rows.filter(F.col("split") == "train")
    row_count = train_df.count()
    threshold = int(
        spark.conf.get(LARGE_TRAINING_SETTING, str(DEFAULT_LARGE_TRAINING_ROWS))
    )
    if not row_count:
        raise ValueError("there are no rows to train on")
    num_partitions = (
        max(settings.partitions, math.ceil(2 * row_count / threshold))
        if row_count > threshold
        else settings.partitions
    )
    supports_binning = (
        backend == "random_forest" or backend in BOOSTED and not settings.stop_early
    )
    use_binned_trainer = (
        row_count > threshold and supports_binning and 1 <= settings.depth <= MAX_DEPTH
    )

    partitioned_df = train_df.repartition(num_partitions, *ROUTE_MONTH)
    feature_array = imputed_feature_array(data.medians)
    row_hash = F.xxhash64(F.lit(settings.seed), *ROUTE_MONTH)
    if use_binned_trainer:
        columns = feature_array.alias("features"), F.shiftrightunsigned(
            row_hash, 32
        ).alias("draw")
    else:
        # Subsampling depends on row order, so sort to keep it deterministic across reruns and task retries.
        partitioned_df = partitioned_df.sortWithinPartitions(*ROUTE_MONTH)
        columns = array_to_vector(feature_array).alias("features"), (
            row_hash % HOLDOUT_INTERVAL == 0
        ).alias("held_back")
    # Truncate the lineage: fitting runs many jobs, and each would otherwise send the full plan to its tasks.
    examples = materialize(partitioned_df.select("label", "weight", *columns))

    start_time, ensemble = time.monotonic(), None
    if use_binned_trainer:
        ensemble_settings = (
            settings.boosting(classify=backend in CLASSIFIERS)
            if backend in BOOSTED
            else settings.forest()
        )
        ensemble = Ensemble.grown(examples, ensemble_settings)
        model = ensemble.model(spark)
    else:
        model = (
            BACKENDS[backend].estimator(settings).setWeightCol("weight").fit(examples)
        )
    train_seconds = time.monotonic() - start_time
    return Predictor(
        backend,
        _strip_training_summary(model, spark),
        data.medians,
        train_seconds,
        ensemble,
    )
