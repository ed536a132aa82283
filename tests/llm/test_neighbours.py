import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlag.llm.neighbours import build_index, search
from airlag.llm.pruned_graph import robust_prune
from tests.llm.corpus import table

SCHEMA = "vec_id long, embedding array<double>"


def test_robust_prune_keeps_diverse_edges_and_prunes_less_with_higher_alpha():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [10, 0]], np.float32)
    candidates = np.array([[4, 3, 2, 2, 1, 0]])
    padding_id = 5
    assert robust_prune(points, np.array([0]), candidates, 1.0, 3).tolist() == [
        [1, 3, padding_id]
    ]
    assert robust_prune(points, np.array([0]), candidates, 1.2, 3).tolist() == [
        [1, 3, 4]
    ]


def test_recall_against_brute_force_with_dense_cluster_and_duplicates(spark):
    matrix = np.random.default_rng(0).normal(size=(3000, 32))
    matrix[1::3] = matrix[1] + 0.01 * matrix[1::3]
    matrix[2::9] = matrix[2]
    vectors = table(spark, list(enumerate(matrix.tolist())), SCHEMA)
    index = build_index(vectors, shard_rows=1500)
    assert sorted(
        row[0] for row in index.nodes.select(F.explode("vec_ids")).collect()
    ) == list(range(3000))
    results = sorted(
        search(
            index, vectors.filter(F.col("vec_id") % 50 == 0), block_rows=25
        ).collect()
    )

    hits = 0
    for query_id in range(0, 3000, 50):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        rows = [row for row in results if row.query_id == query_id]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        hits += len({row.vec_id for row in rows} & set(true_neighbours))
    assert hits / 600 >= 0.95


def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (4, [1.0, -2.0]),
        (6, [1e30, 0.0]),
        (7, [1.0] * 3),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    vectors = table(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (None, [1.0, 0.0]),
            *enumerate(invalid_embeddings, 20),
        ],
        SCHEMA,
    )
    results = sorted(search(build_index(vectors), vectors).collect())
    assert results[:4] == [
        (0, 1, 9, 0.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, 2.0),
        (0, 4, 6, 1e30),
    ]
    assert len(results) == 20 and {row.query_id for row in results} == {0, 4, 5, 6, 9}
