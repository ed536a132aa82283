"""Connected components, using union-find within a task and star contraction across a DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.llm.relational import salted_join_groups, stored


class DisjointSets:
    """Vectorised union-find over `range(size)`. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            parents := self._parent[members], grandparents := self._parent[parents]
        ):
            self._parent[members] = grandparents
        return parents

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(self._parent, left, right)


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    min_id = F.least(F.min("other"), F.col("node")).alias("smallest")
    return stored(
        edges.groupBy("node").agg(min_id, F.count("*").alias("group_size")),
        "neighbourhoods",
    )


def _relink_to_min_neighbour(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each edge's destination to the minimum id in its source's neighbourhood."""
    joined = salted_join_groups(edges, neighbourhoods, "node", F.col("other"))
    return joined.select(F.col("other").alias("node"), F.col("smallest").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component_id`, the minimum id in its component.

    Each input edge must point from `node` to a smaller `other`.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is
    a star, which takes a polylogarithmic number of steps. High-degree nodes are salted to limit skew.
    """
    while True:
        edges = stored(edges.select("node", "other").distinct(), "links")
        reversed_edges = edges.select(
            F.col("other").alias("node"), F.col("node").alias("other")
        )
        neighbourhoods = _aggregate_neighbourhoods(edges.union(reversed_edges))
        if neighbourhoods.filter(
            (F.col("smallest") < F.col("node")) & (F.col("group_size") > 1)
        ).isEmpty():
            return edges.withColumnRenamed("other", "component_id")
        edges = stored(
            _relink_to_min_neighbour(reversed_edges, neighbourhoods), "links"
        )
        lower_neighbourhoods = _aggregate_neighbourhoods(edges)
        edges = (
            _relink_to_min_neighbour(edges, lower_neighbourhoods)
            .filter(F.col("node") != F.col("other"))
            .union(lower_neighbourhoods.select("node", "smallest"))
        )
