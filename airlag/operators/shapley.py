"""Exact Shapley values of a tree ensemble's predictions.

Excluded features are marginalized over the training rows that passed each split, as in
Lundberg et al., "Consistent Individualized Feature Attribution for Tree Ensembles" (2018).
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of (row, leaf, feature) combinations per chunk, sized for the CPU cache.
_CHUNK_CELLS = 1 << 16
_UNCONSTRAINED = (-np.inf, np.inf, 1.0)


@dataclass(frozen=True)
class Leaves:
    """Leaf values and path conditions. Arrays other than `value` have one row per feature on a leaf's path.

    A row reaches a leaf if every condition `low < x[feature] <= high` holds. `cover` is the fraction of
    training rows that passed that feature's splits. Short paths are padded with always-true conditions.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cover: np.ndarray

    @property
    def expected_value(self) -> float:
        """The baseline prediction when no feature is known."""
        return float(self.value @ self.cover.prod(axis=0))

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """Return the Shapley value of each feature for each row."""
        return (
            self._by_outcome(rows)
            if len(rows) > 2 ** len(self.cover)
            else self._by_row(rows)
        )

    def _credit(
        self, satisfied: np.ndarray, leaf_slice: slice = slice(None)
    ) -> np.ndarray:
        """Compute attributions by sample, condition and leaf, given the conditions each sample `satisfied`.

        The probability of reaching a leaf is a product with one factor per feature. Its Shapley values
        are therefore integrals of polynomials along the line from no features known to all known,
        which Gauss-Legendre quadrature evaluates exactly.
        """
        value = self.value[leaf_slice]
        cover = self.cover[:, leaf_slice]
        delta = satisfied - cover
        integral = np.zeros_like(delta)
        for point, weight in zip(
            *np.polynomial.legendre.leggauss((len(cover) + 1) // 2)
        ):
            factors = cover + (point + 1) / 2 * delta
            integral += (
                weight / 2 * value * factors.prod(axis=1, keepdims=True)
            ) / factors
        return delta * integral

    def _by_row(self, rows: np.ndarray) -> np.ndarray:
        chunk_size = max(1, _CHUNK_CELLS // self.cover.size)
        shap_values = []
        for start in range(0, len(rows), chunk_size):
            feature_values = rows[start : start + chunk_size, self.feature]
            attributions = self._credit(
                (feature_values > self.low) & (feature_values <= self.high)
            )
            shap_values += [
                np.bincount(self.feature.ravel(), row.ravel(), rows.shape[1])
                for row in attributions
            ]
        return np.array(shap_values)

    def _by_outcome(self, rows: np.ndarray) -> np.ndarray:
        """Precompute leaf attributions per outcome (a bitmask of failed conditions), then look up each row's."""
        depth = len(self.cover)
        columns = np.ascontiguousarray(rows.T)
        satisfied = (
            np.arange(1 << depth)[:, None, None] >> np.arange(depth)[:, None]
        ) & 1 == 0
        chunk_size = max(1, _CHUNK_CELLS // satisfied.size)
        shap_values = np.zeros(columns.shape)
        bits = (1 << np.arange(depth)).astype(np.min_scalar_type((1 << depth) - 1))
        path_lengths = (
            (np.isfinite(self.low) | np.isfinite(self.high)).sum(axis=0).clip(1)
        )

        # Cache the masks because neighbouring leaves share most of their conditions.
        @lru_cache(maxsize=4 * depth)
        def get_failure_mask(
            condition_index: int, feature: int, low: float, high: float
        ) -> np.ndarray:
            return (
                ~((columns[feature] > low) & (columns[feature] <= high))
                * bits[condition_index]
            )

        for start in range(0, len(self.value), chunk_size):
            for leaf, attributions in enumerate(
                self._credit(satisfied, slice(start, start + chunk_size)).T.copy(),
                start,
            ):
                features = self.feature[: path_lengths[leaf], leaf]
                outcome = sum(
                    map(
                        get_failure_mask,
                        range(depth),
                        features,
                        self.low[:, leaf],
                        self.high[:, leaf],
                    )
                ).astype(int)
                for feature, attribution_by_outcome in zip(features, attributions):
                    shap_values[feature] += attribution_by_outcome[outcome]
        return shap_values.T


def _leaf_paths(
    nodes: dict, tree_id: int, node_id: int, conditions: dict
) -> Iterator[tuple[float, dict]]:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        yield node.prediction, conditions
        return
    feature = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    low, high, cover = conditions.get(feature, _UNCONSTRAINED)
    child_bounds = {
        node.leftChild: (low, min(high, threshold)),
        node.rightChild: (max(low, threshold), high),
    }
    for child_id, bounds in child_bounds.items():
        fraction = nodes[tree_id, child_id].rawCount / node.rawCount
        yield from _leaf_paths(
            nodes,
            tree_id,
            child_id,
            {**conditions, feature: (*bounds, cover * fraction)},
        )


def extract_leaves(nodes_df: DataFrame, tree_weights: Sequence[float]) -> Leaves:
    """Extract the leaves of a Spark ML ensemble from the saved model's node table."""
    nodes = {(tree_id, node.id): node for tree_id, node in nodes_df.collect()}
    paths = [
        (
            weight * prediction,
            [(feature, *condition) for feature, condition in conditions.items()],
        )
        for tree_id, weight in enumerate(tree_weights)
        for prediction, conditions in _leaf_paths(nodes, tree_id, 0, {})
    ]
    depth = max(1, *(len(conditions) for _, conditions in paths))
    padded = np.array(
        [
            conditions + [(0, *_UNCONSTRAINED)] * (depth - len(conditions))
            for _, conditions in paths
        ]
    )
    feature, low, high, cover = np.ascontiguousarray(padded.T)
    return Leaves(
        np.array([value for value, _ in paths]), feature.astype(int), low, high, cover
    )


def shapley_values(leaves: Leaves, features: Column) -> Column:
    """Return an array column with each feature's contribution to the prediction."""

    @F.pandas_udf("array<double>")
    def contributions(vectors: pd.Series) -> pd.Series:
        return pd.Series(
            list(leaves.contributions(np.array(vectors.tolist()))), dtype=object
        )

    return contributions(features)
