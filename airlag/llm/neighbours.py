"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so dense clusters and heavily
duplicated vectors cannot cause skew. Each block of queries searches every shard, and the candidates
are ranked by exact distance in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlag.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_edges,
    insertion_order,
    rescale_to_float32,
)
from airlag.llm.relational import deduplicate_by_id, stored
from airlag.llm.tasks import arrow_schema, group_evenly, map_shards
from airlag.operators.ranking import top_per_group

NODE_SCHEMA = "shard int, node int, vec_ids array<long>, embedding array<double>, edges array<int>"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class GraphIndex:
    """A materialized node table with `NODE_SCHEMA`. Identical vectors within a shard share one node."""

    nodes: DataFrame
    shards: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return deduplicate_by_id(vectors, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[pa.Table, np.ndarray]]:
    """Map each embedding dimension to its rows and their embedding matrix."""
    dims = pc.list_value_length(table["embedding"])
    groups = {
        dim: table.filter(pc.equal(dims, dim))
        for dim in sorted(pc.unique(dims).to_pylist())
    }
    return {
        dim: (group, pc.list_flatten(group["embedding"]).to_numpy().reshape(-1, dim))
        for dim, group in groups.items()
    }


def _index_shard(shard: pa.Table, settings: GraphSettings) -> dict:
    columns = {"node": [], "vec_ids": [], "embedding": [], "edges": []}
    for rows, matrix in _group_by_dimension(shard.sort_by("vec_id")).values():
        vectors, inverse, counts = np.unique(
            matrix, axis=0, return_inverse=True, return_counts=True
        )
        vec_ids = np.split(
            rows["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")],
            np.cumsum(counts)[:-1],
        )
        (points,) = rescale_to_float32(vectors)
        order = insertion_order(points, settings.seed)
        columns["node"].extend(range(len(order)))
        columns["vec_ids"].extend(vec_ids[i] for i in order)
        columns["embedding"].extend(vectors[order])
        columns["edges"].extend(
            edges[edges < len(order)] for edges in build_edges(points[order], settings)
        )
    return columns | {"shard": shard["shard"][: len(columns["node"])]}


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = 8192,
) -> GraphIndex:
    """Build a graph index over valid `vec_id` and `embedding` rows, in shards of about `shard_rows` rows.

    Vectors that are null, empty, all zero, or contain a null or non-finite value are excluded. Rows with
    a null id are dropped and the rest are deduplicated by id. Each embedding dimension is indexed separately.
    """
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    nodes = map_shards(
        _filter_valid_vectors(vectors),
        partial(_index_shard, settings=settings),
        NODE_SCHEMA,
        "vec_id",
        num_shards,
    )
    return GraphIndex(stored(nodes, "graph-index"), num_shards)


def _edge_matrix(nodes: pa.Table) -> np.ndarray:
    degrees = pc.list_value_length(nodes["edges"]).to_numpy()
    edges = np.full((len(nodes), degrees.max()), len(nodes), np.int32)
    edges[np.arange(edges.shape[1]) < degrees[:, None]] = pc.list_flatten(
        nodes["edges"]
    ).to_numpy()
    return edges


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, beam_width: int
) -> Iterator[dict]:
    graphs = _group_by_dimension(shard.sort_by("node"))
    for dim, (queries, query_vectors) in _group_by_dimension(query_block).items():
        if dim not in graphs:
            continue
        nodes, vectors = graphs[dim]
        edges, vec_ids, query_ids = (
            _edge_matrix(nodes),
            nodes["vec_ids"].to_pylist(),
            queries["vec_id"].to_pylist(),
        )
        points, query_points = rescale_to_float32(vectors, query_vectors)
        for start in range(0, len(query_points), _QUERY_BATCH_SIZE):
            beams, _ = beam_search(
                points,
                edges,
                query_points[start : start + _QUERY_BATCH_SIZE],
                beam_width,
            )
            for query_idx, node_ids in enumerate(beams, start):
                node_ids = node_ids[node_ids < len(points)]
                distances = np.linalg.norm(
                    vectors[node_ids] - query_vectors[query_idx], axis=1
                ).tolist()
                matches = (
                    (dist, vec_id)
                    for dist, node in zip(distances, node_ids)
                    for vec_id in vec_ids[node][: k + 1]
                )
                for dist, vec_id in sorted(
                    match for match in matches if match[1] != query_ids[query_idx]
                )[:k]:
                    yield {
                        "query_id": query_ids[query_idx],
                        "vec_id": vec_id,
                        "score": dist,
                    }


def search(
    index: GraphIndex,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 160,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each valid query as `query_id`, `rank`, `vec_id` and `score`.

    Queries have `vec_id` and `embedding`, and never match their own id. `score` is the distance, and ties
    go to the smaller id. A query with fewer than `k` candidates returns all of them; with no queries or
    candidates the result is empty. A larger `beam_width` improves recall. Each task holds one shard and
    about `block_rows` queries.
    """
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_groups = num_blocks * index.shards
    num_shards = F.lit(index.shards)
    first_group = (
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int") * num_shards
    )
    keyed_queries = _filter_valid_vectors(queries).withColumn(
        "meeting", F.explode(F.sequence(first_group, first_group + num_shards - 1))
    )
    keyed_nodes = index.nodes.withColumn(
        "meeting", F.explode(F.sequence("shard", F.lit(num_groups - 1), num_shards))
    )
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_cogroup(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_search_shard(query_block, shard, k, max(beam_width, k + 1))), schema
        )

    cogrouped = group_evenly(keyed_queries, "meeting", num_groups).cogroup(
        group_evenly(keyed_nodes, "meeting", num_groups)
    )
    nearest = top_per_group(
        cogrouped.applyInArrow(search_cogroup, _MATCH_SCHEMA),
        ["query_id"],
        ["score", "vec_id"],
        k,
        "rank",
    )
    return nearest.select("query_id", "rank", "vec_id", "score")
