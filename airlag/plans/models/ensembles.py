"""Convert boosted trees and random forests to native Spark ML models for scoring, persistence and explanation."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlag.operators.boosting import (
    Boosting,
    Tree,
    fit_boosted_trees,
    explained_sum_of_squares,
    predict_margins,
)
from airlag.operators.forest import Forest, fit_random_forest
from airlag.sources.workspace import new_scratch_path

_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>
    >
"""


def _flatten_subtree(
    tree: Tree,
    bin_edges: Sequence[np.ndarray],
    level: int = 0,
    node: int = 0,
    root_id: int = 0,
) -> list[tuple]:
    """Return a subtree's nodes in pre-order. A node's impurity is the variance reduction from its subtree's splits."""
    leaf_stats = tree.totals.reshape(3, 1 << level, -1)[:, node]
    row_count, weight, residual = leaf_stats.sum(axis=1).tolist()
    mean = residual / max(weight, 1)
    sum_sq = float(explained_sum_of_squares(leaf_stats).sum())
    node_fields = (
        root_id,
        mean,
        max(sum_sq / max(weight, 1) - mean**2, 0.0),
        [weight, residual, sum_sq],
        int(row_count),
    )
    if level == len(tree.levels) or node not in tree.levels[level]:
        return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
    feature, split_bin = tree.levels[level][node]
    gain = max(
        float(explained_sum_of_squares(leaf_stats.reshape(3, 2, -1).sum(axis=2)).sum())
        / weight
        - mean**2,
        0.0,
    )
    left = _flatten_subtree(tree, bin_edges, level + 1, 2 * node, root_id + 1)
    right = _flatten_subtree(
        tree, bin_edges, level + 1, 2 * node + 1, root_id + 1 + len(left)
    )
    return [
        (
            *node_fields,
            gain,
            left[0][0],
            right[0][0],
            (feature, [float(bin_edges[feature][split_bin])], -1),
        ),
        *left,
        *right,
    ]


def _metadata(
    spark: SparkSession, model_type: type[Model], params: dict, **extra: int
) -> str:
    class_name = f"{model_type.__module__}.{model_type.__name__}".replace(
        "pyspark", "org.apache.spark"
    )
    metadata = {
        "class": class_name,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": model_type.__name__,
    }
    return json.dumps(
        {
            **metadata,
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
            **extra,
        }
    )


def _to_classifier_node(node: tuple) -> tuple:
    """Convert a node fitted to labels -1 and 1 into a classifier node with a class, Gini impurity and class weights."""
    node_id, mean, _, (weight, label_sum, _), row_count, gain, *split_fields = node
    class_weights = [(weight - label_sum) / 2, (weight + label_sum) / 2]
    return (
        node_id,
        float(mean > 0),
        (1 - mean**2) / 2,
        class_weights,
        row_count,
        gain / 2 if gain > 0 else gain,
        *split_fields,
    )


def _load_as_spark_model(
    spark: SparkSession,
    model_type: type[Model],
    model_metadata: str,
    tree_metadata: str,
    trees: Sequence[Tree],
    nodes: list,
) -> Model:
    """Write the trees in Spark ML's persistence format and load them back as a model."""
    tree_rows = [(tree.number, tree_metadata, float(tree.weight)) for tree in trees]
    model_dir = new_scratch_path(spark, "model")
    for name, file_format, rows, schema in (
        ("metadata", "text", [(model_metadata,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            tree_rows,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", nodes, _NODE_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.save(
            f"{model_dir}/{name}", file_format
        )
    return model_type.load(model_dir)


def _shared_params(plan: Boosting | Forest) -> dict:
    return {
        "maxDepth": plan.depth,
        "subsamplingRate": float(plan.subsample),
        "minInstancesPerNode": plan.min_leaf_rows,
        "seed": plan.seed,
    }


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble trained on blocks of binned rows, with each feature's bin edges."""

    plan: Boosting | Forest
    trees: list[Tree]
    borders: list[np.ndarray]

    @classmethod
    def grown(
        cls, examples: DataFrame, plan: Boosting | Forest, overlap: bool = True
    ) -> "Ensemble":
        return cls(
            plan,
            *(
                fit_random_forest(examples, plan)
                if isinstance(plan, Forest)
                else fit_boosted_trees(examples, plan, overlap)
            ),
        )

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 or the regression prediction for a feature array, matching `model`."""
        margin = predict_margins(self.trees, self.borders, features)
        if isinstance(self.plan, Forest):
            return (1 + margin / len(self.trees)) / 2
        return (1 + F.tanh(margin)) / 2 if self.plan.classify else margin

    def model(self, spark: SparkSession) -> Model:
        """Convert the ensemble to an equivalent Spark ML model."""
        plan = self.plan
        sizes = {"numFeatures": len(self.borders), "numTrees": len(self.trees)}
        nodes = [
            (tree.number, node)
            for tree in self.trees
            for node in _flatten_subtree(tree, self.borders)
        ]
        if isinstance(plan, Forest):
            model_type = RandomForestClassificationModel
            params = {"impurity": "gini", "numTrees": plan.trees}
            tree_metadata = _metadata(
                spark, DecisionTreeClassificationModel, {"impurity": "gini"}
            )
            nodes, sizes["numClasses"] = [
                (tree_id, _to_classifier_node(node)) for tree_id, node in nodes
            ], 2
        else:
            model_type = GBTClassificationModel if plan.classify else GBTRegressionModel
            tree_metadata = _metadata(spark, DecisionTreeRegressionModel, {})
            params = {
                "maxIter": plan.trees,
                "stepSize": float(plan.learning_rate),
                "featureSubsetStrategy": str(float(plan.feature_share)),
            }
        model_metadata = _metadata(
            spark, model_type, _shared_params(plan) | params, **sizes
        )
        return _load_as_spark_model(
            spark, model_type, model_metadata, tree_metadata, self.trees, nodes
        )


def fit_ensemble(
    examples: DataFrame, plan: Boosting | Forest, overlap: bool = True
) -> Model:
    """Train an ensemble on blocks of binned rows and return only its Spark ML model."""
    return Ensemble.grown(examples, plan, overlap).model(examples.sparkSession)
