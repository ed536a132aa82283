"""Compare block-based histogram boosting with Spark ML's implementation on random data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from airlag.operators import boosting
from airlag.plans.models.ensembles import fit_ensemble
from airlag.plans.models.learners import (
    BOOSTED,
    LARGE_TRAINING_SETTING,
    TrainingData,
    TreeSettings,
    imputed_feature_array,
    fit,
)
from airlag.sources.workspace import materialize
from tests.conftest import configured
from tests.made_up import make_df

NUM_ROWS = 4000
SMALL_TREE_SETTINGS = TreeSettings(
    trees=12, depth=3, learning_rate=0.1, min_leaf_rows=150
)
FORCE_LARGE_TRAINING_SETTINGS = {LARGE_TRAINING_SETTING: "1000"}


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, [20, 12, 2, 9, 1], (NUM_ROWS, 5))
    labels = (
        values[:, 0] / 20
        + values[:, 1] * values[:, 2] / 12
        + rng.normal(0, 0.3, NUM_ROWS)
        > 0.8
    )
    rows = [
        ("AA", f"A{n}", 2020, 1, "train", int(label), 1 + n % 7 / 3, *row)
        for n, (label, row) in enumerate(zip(labels, values.tolist()))
    ]
    key_schema = "carrier string, airport string, year int, month int"
    schema = f"{key_schema}, split string, label int, weight double, a int, b int, flag int, noise int, constant int"
    return TrainingData(
        materialize(make_df(spark, rows, schema)),
        dict.fromkeys("a b flag noise constant".split()),
        {},
    )


def predict_probabilities(predictor, data) -> np.ndarray:
    return (
        predictor.score(data.rows).toPandas().sort_values("airport").probability.values
    )


@pytest.mark.parametrize("backend", BOOSTED)
def test_model_matches_spark_ml_without_subsampling_or_overlap(data, backend):
    settings = replace(SMALL_TREE_SETTINGS, subsample=1.0, feature_share=1.0)
    expected = fit(data, backend, settings)
    train_df = data.rows.select(
        "label", "weight", imputed_feature_array(data.medians).alias("features")
    )
    params = settings.boosting(classify=backend == "boosted_trees")
    actual = replace(
        expected,
        model=fit_ensemble(
            train_df.withColumn("draw", F.lit(7)), params, overlap=False
        ),
    )
    assert actual.model.totalNumNodes == expected.model.totalNumNodes
    assert predict_probabilities(actual, data) == pytest.approx(
        predict_probabilities(expected, data), abs=1e-5
    )
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-5)


def test_large_fit_runs_one_job_per_tree_and_matches_spark_ml_loss(spark, data):
    sc = spark.sparkContext
    settings = replace(SMALL_TREE_SETTINGS, trees=40, depth=4, min_leaf_rows=20)
    sc.setLocalProperty("spark.jobGroup.id", "large-fit")
    with configured(spark, FORCE_LARGE_TRAINING_SETTINGS):
        actual = fit(data, "boosted_trees", settings)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        settings.trees
        < len(sc.statusTracker().getJobIdsForGroup("large-fit"))
        < 2 * settings.trees
    )
    assert [tree.depth for tree in actual.model.trees] == [
        settings.depth
    ] * settings.trees
    assert actual.importances()["constant"] == 0

    eval_df = data.rows.withColumns(
        {
            "features": array_to_vector(imputed_feature_array(data.medians)),
            "weight": F.lit(1.0),
        }
    )
    expected_loss = fit(data, "boosted_trees", settings).model.evaluateEachIteration(
        eval_df
    )[-1]
    assert actual.model.evaluateEachIteration(eval_df)[-1] == pytest.approx(
        expected_loss, rel=0.02
    )


def test_large_fit_subsamples_at_configured_rate_regardless_of_partitioning(
    spark, data, monkeypatch, tmp_path
):
    with configured(spark, FORCE_LARGE_TRAINING_SETTINGS):
        first = fit(data, "boosted_regression", SMALL_TREE_SETTINGS)
        monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
        second = fit(
            replace(data, rows=data.rows.repartition(5)),
            "boosted_regression",
            SMALL_TREE_SETTINGS,
        )
    assert list(predict_probabilities(first, data)) == list(
        predict_probabilities(second, data)
    )

    first.model.save(f"{tmp_path}/model")
    roots_df = (
        spark.read.parquet(f"{tmp_path}/model/data")
        .where("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    sample_sizes = [row.rawCount for row in roots_df.collect()]
    assert (
        sample_sizes
        == pytest.approx(
            [SMALL_TREE_SETTINGS.subsample * NUM_ROWS] * SMALL_TREE_SETTINGS.trees,
            rel=0.03,
        )
        and len(set(sample_sizes)) > 1
    )


def test_shallow_trees_are_batched_and_get_separate_histograms():
    rng = np.random.default_rng(5)
    params = replace(SMALL_TREE_SETTINGS, depth=5).boosting(classify=False)
    block = {
        "bins": rng.integers(boosting.BINS, size=(3, NUM_ROWS), dtype=np.uint8),
        "draw": rng.integers(2**32, size=NUM_ROWS, dtype=np.uint32),
        **{
            name: rng.integers(1, 9, NUM_ROWS).astype(np.float32)
            for name in ("label", "weight", "margin")
        },
    }
    levels = [
        {node: (level % 3, 9 + node) for node in range(1 << level)}
        for level in range(4)
    ]
    active_trees = [
        boosting.Tree(5 - depth, 0.1, levels[:depth]) for depth in (4, 3, 2, 1, 0)
    ]
    assert [len(batch) for batch in boosting._batch_trees(active_trees)] == [1, 1, 3]

    row_stats = (
        np.ones(NUM_ROWS),
        block["weight"],
        2 * block["weight"] * (block["label"] - block["margin"]),
    )
    expected = []
    for tree in active_trees:
        sample_mask = boosting.row_random_values(tree, block, params.seed) < int(
            params.subsample * 2**32
        )
        for node in range(1 << len(tree.levels)):
            node_mask = sample_mask & (tree.nodes_of(block["bins"]) == node)
            expected.append(
                [
                    [np.bincount(bins, stat * node_mask) for bins in block["bins"]]
                    for stat in row_stats
                ]
            )
    (actual,) = boosting._compute_histograms([block], params, 3, [], active_trees)
    assert np.array_equal(actual.swapaxes(0, 1), expected)


def test_large_forest_trains_on_blocks_with_error_comparable_to_spark_ml(
    spark, data, monkeypatch, tmp_path
):
    settings = replace(SMALL_TREE_SETTINGS, trees=80, depth=5)
    expected = fit(data, "random_forest", settings)
    monkeypatch.setattr("pyspark.ml.classification.RandomForestClassifier.fit", None)
    with configured(spark, FORCE_LARGE_TRAINING_SETTINGS):
        actual = fit(data, "random_forest", settings)
    assert actual.model.getNumTrees == actual.branching_trees() == settings.trees
    assert actual.importances() == pytest.approx(expected.importances(), abs=0.05)

    mse = F.avg((F.col("probability") - F.col("label")) ** 2)
    errors = [
        predictor.score(data.rows).agg(mse).first()[0]
        for predictor in (actual, expected)
    ]
    assert errors[0] <= 1.02 * errors[1]

    actual.model.save(f"{tmp_path}/model")
    roots_df = (
        spark.read.parquet(f"{tmp_path}/model/data")
        .where("nodeData.id = 0")
        .select("nodeData.rawCount")
    )
    sample_sizes = [row.rawCount for row in roots_df.collect()]
    assert (
        sample_sizes
        == pytest.approx([settings.subsample * NUM_ROWS] * settings.trees, rel=0.08)
        and len(set(sample_sizes)) > 1
    )


@pytest.mark.parametrize("backend", [*BOOSTED, "random_forest"])
def test_large_fit_block_scoring_matches_row_scoring(spark, data, backend, monkeypatch):
    monkeypatch.setattr(boosting, "_SCORED_AT_ONCE", 700)
    with configured(
        spark,
        {
            **FORCE_LARGE_TRAINING_SETTINGS,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
        },
    ):
        predictor = fit(data, backend, SMALL_TREE_SETTINGS)
        assert predictor.ensemble is not None
        assert predict_probabilities(predictor, data) == pytest.approx(
            predict_probabilities(replace(predictor, ensemble=None), data), abs=1e-12
        )


def make_random_block(
    num_rows: int, features: int, heaviest: int = 9
) -> boosting.Block:
    rng = np.random.default_rng(7)
    return {
        "bins": rng.integers(boosting.BINS, size=(features, num_rows), dtype=np.uint8),
        "draw": rng.integers(2**32, size=num_rows, dtype=np.uint32),
        "weight": rng.integers(1, heaviest, num_rows).astype(np.float32),
        **{
            name: rng.integers(2, size=num_rows).astype(np.float32)
            for name in ("label", "margin")
        },
    }


def test_histograms_are_exact_and_scan_fewer_rows_with_large_weights_and_skewed_node(
    monkeypatch,
):
    block = make_random_block(NUM_ROWS, 3, heaviest=2**34)
    params = replace(SMALL_TREE_SETTINGS, depth=8, subsample=1.0).boosting(
        classify=False
    )
    skewed_levels = [{0: (level % 3, 30 - level // 3)} for level in range(7)]
    active_trees = [boosting.Tree(1, 0.1, skewed_levels), boosting.Tree(2, 0.1)]
    row_counts = []
    original_node_sums = boosting._node_sums
    monkeypatch.setattr(
        boosting,
        "_node_sums",
        lambda *args: row_counts.append(len(args[0])) or original_node_sums(*args),
    )
    (actual,) = boosting._compute_histograms([block], params, 3, [], active_trees)
    assert sum(row_counts) < 1.3 * NUM_ROWS

    row_stats = (
        np.ones(NUM_ROWS),
        block["weight"],
        2 * block["weight"] * (block["label"] - block["margin"]),
    )
    node_masks = [
        tree.nodes_of(block["bins"]) == node
        for tree in active_trees
        for node in range(1 << len(tree.levels))
    ]
    expected = [
        [
            [np.bincount(bins, stat * mask) for bins in block["bins"]]
            for mask in node_masks
        ]
        for stat in row_stats
    ]
    assert np.array_equal(actual, expected)


def test_skipping_aggregation_of_functionally_dependent_features_preserves_trees(
    data, monkeypatch
):
    a, b = F.col("a"), F.col("b")
    almost_dependent = F.when(F.col("airport") == "A5", 1 - b % 2).otherwise(b % 2)
    features = F.array(a % 3, a, b, -b, almost_dependent).cast("array<double>")
    columns = {
        "features": features,
        "label": a % 3 + F.col("label"),
        "draw": F.abs(F.hash("airport")),
    }
    train_df = materialize(data.rows.repartition(3).withColumns(columns))
    params = SMALL_TREE_SETTINGS.boosting(classify=False)

    implied = {}
    original_implied_features = boosting._implied_features
    monkeypatch.setattr(
        boosting,
        "_implied_features",
        lambda *args: implied.update(original_implied_features(*args)) or implied,
    )
    actual, _ = boosting.fit_boosted_trees(train_df, params)
    assert {feature: source for feature, (source, _) in implied.items()} == {0: 1, 3: 2}

    monkeypatch.setattr(boosting, "_implied_features", lambda *_: {})
    expected, _ = boosting.fit_boosted_trees(train_df, params)
    assert [tree.levels for tree in actual] == [tree.levels for tree in expected]
    assert np.array_equal(
        [tree.totals for tree in actual], [tree.totals for tree in expected]
    )


def test_splits_shared_across_trees_are_evaluated_once_per_block():
    block = make_random_block(1001, 3)
    accessed_features = []

    class BinsSpy(np.ndarray):
        def __getitem__(self, feature):
            accessed_features.append(feature)
            return np.asarray(self)[feature]

    levels = [{0: (0, 15)}, {0: (1, 7), 1: (2, 20)}, {1: (2, 20), 2: (0, 25)}]
    trees = [
        boosting.Tree(tree_id, 1.0, levels, np.array([[1] * 8, [1] * 8, range(8)]))
        for tree_id in range(50)
    ]
    actual = boosting._update_margins(
        block | {"bins": block["bins"].view(BinsSpy)}, trees
    )["margin"]
    assert sorted(accessed_features) == [0, 0, 1, 2]

    for row, old_margin, new_margin in zip(
        block["bins"].T.tolist(), block["margin"], actual
    ):
        node = 0
        for splits in levels:
            node = 2 * node + (
                node in splits and row[splits[node][0]] > splits[node][1]
            )
        assert new_margin == old_margin + len(trees) * node
