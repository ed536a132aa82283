"""Random forest classifier for large training sets with 0/1 labels, using the binned blocks from `boosting`.

Spark ML stores a bootstrap count per tree with every row, which for hundreds of trees is far larger
than the row itself. This module recomputes the counts in each pass from one random value per row.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from airlag.operators.boosting import (
    BINS,
    MAX_DEPTH,
    Block,
    Tree,
    add_level,
    sum_arrays,
    bin_examples,
    chance,
    row_random_values,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Train trees in groups of about this many leaves to limit the size of the histograms each task returns.
_LEAVES_PER_GROUP = 2048
_RANDOM_BITS = 16
_MAX_BOOTSTRAP_COUNT = 12


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Each tree samples a `subsample` fraction of the rows with replacement."""

    trees: int
    depth: int
    subsample: float
    min_leaf_rows: int
    seed: int


def _poisson_quantiles(mean: float) -> np.ndarray:
    """Build a lookup table of Poisson quantiles, indexed by the leading bits of a random value."""
    cdf = np.cumsum(
        [
            math.exp(-mean) * mean**k / math.factorial(k)
            for k in range(_MAX_BOOTSTRAP_COUNT)
        ]
    )
    return np.searchsorted(
        cdf, (np.arange(1 << _RANDOM_BITS) + 0.5) / (1 << _RANDOM_BITS)
    ).astype(np.uint8)


def _sample_candidate_features(
    tree: Tree, bin_edges: Sequence[np.ndarray], seed: int
) -> np.ndarray:
    """Sample ceil(sqrt(n)) of the n features as split candidates per open node, picking constant features last."""
    num_nodes = 1 << len(tree.levels)
    is_constant = [not len(edges) for edges in bin_edges]
    sort_keys = (
        chance(seed, tree.number, num_nodes).random((num_nodes, len(bin_edges)))
        + is_constant
    )
    return sort_keys.argsort()[:, : math.ceil(math.sqrt(len(bin_edges)))]


def _compute_histograms(
    blocks: Iterable[Block], plan: Forest, trees: Sequence[Tree], candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield row count, weight and weighted label (-1 or 1) by tree, open node, candidate feature and bin."""
    _, num_nodes, num_candidates = candidates.shape
    poisson_table = _poisson_quantiles(plan.subsample)
    sums = np.zeros((len(trees), num_candidates, num_nodes * 2 * BINS), complex)
    for block in blocks:
        bins = block["bins"]
        labels = block["label"].astype(np.intp)
        # Pack count and weight into one complex number.
        row_stats = 1 + 1j * block["weight"].astype(float)
        for tree, features, tree_sums in zip(trees, candidates, sums):
            bootstrap_counts = poisson_table.take(
                row_random_values(tree, block, plan.seed) >> (32 - _RANDOM_BITS)
            )
            indices = np.flatnonzero(bootstrap_counts > 0)
            nodes = tree.nodes_of(bins).take(indices).astype(np.intp)
            values = row_stats.take(indices) * bootstrap_counts.take(indices)
            offsets = (2 * nodes + labels.take(indices)) * BINS
            for feature_offsets, candidate_sums in zip(
                features.T * len(labels), tree_sums
            ):
                np.add.at(
                    candidate_sums,
                    offsets + bins.take(feature_offsets.take(nodes) + indices),
                    values,
                )
    negative, positive = sums.reshape(
        len(trees), num_candidates, num_nodes, 2, BINS
    ).transpose(3, 0, 2, 1, 4)
    yield np.stack(
        [
            (positive + negative).real,
            (positive + negative).imag,
            (positive - negative).imag,
        ],
        axis=1,
    )


def fit_random_forest(
    examples: DataFrame, plan: Forest
) -> tuple[list[Tree], list[np.ndarray]]:
    """Fit a random forest on all `examples` and return its trees with each feature's bin edges.

    Input requirements are the same as for `fit_boosted_trees`. With two classes, maximizing variance
    reduction is equivalent to minimizing Gini impurity.
    """
    if (
        min(plan.trees, plan.min_leaf_rows) < 1
        or not 1 <= plan.depth <= MAX_DEPTH
        or not 0 < plan.subsample <= 1
    ):
        raise ValueError(
            f"counts must be positive, the depth at most {MAX_DEPTH} and the share at most 1: {plan}"
        )
    trees = [Tree(tree_index, 1.0) for tree_index in range(plan.trees)]
    group_size = _LEAVES_PER_GROUP >> plan.depth
    blocks, bin_edges = bin_examples(examples)
    try:
        for start in range(0, plan.trees, group_size):
            group = trees[start : start + group_size]
            for _ in range(plan.depth):
                candidates = np.array(
                    [
                        _sample_candidate_features(tree, bin_edges, plan.seed)
                        for tree in group
                    ]
                )
                histograms = sum_arrays(
                    blocks.mapPartitions(
                        partial(
                            _compute_histograms,
                            plan=plan,
                            trees=group,
                            candidates=candidates,
                        )
                    )
                )
                for tree, features, tree_histograms in zip(
                    group, candidates.tolist(), histograms
                ):
                    add_level(tree, tree_histograms, plan.depth, plan.min_leaf_rows)
                    splits = tree.levels[-1].items()
                    tree.levels[-1] = {
                        node: (features[node][index], split_bin)
                        for node, (index, split_bin) in splits
                    }
    finally:
        blocks.unpersist()
    return trees, bin_edges
