"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import bag, run_sql
from tillhouse.llm.jobs import nearest_embeddings
from tillhouse.llm.top_k import SortedLists, quantize, top_k_inner_products
from tillhouse.specs import load_spec


def brute_force_top_k(rows, k):
    valid_rows = [
        (key, x)
        for key, x in rows
        if key is not None and x is not None and None not in x
    ]
    neighbors = []
    for query_id, query in valid_rows:
        scores = [(-sum(a * b for a, b in zip(query, x)), key) for key, x in valid_rows]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        neighbors += [
            (query_id, rank, key, -neg_score)
            for rank, (neg_score, key) in enumerate(top_k, 1)
        ]
    return neighbors


CASES = {
    "ties": list(
        enumerate(np.random.default_rng(0).integers(-2, 3, (150, 3)).tolist())
    ),
    "dense": list(
        enumerate(np.random.default_rng(1).integers(-99, 99, (150, 24)).tolist())
    ),
    "odd": [
        (1, None),
        (2, [1, None]),
        (None, [9, 9]),
        (3, []),
        (4, [2]),
        (-5, [-3, 4, 1]),
    ],
    "huge": [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3])],
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_blockwise_top_k_matches_brute_force(spark, case):
    vectors = spark.createDataFrame(CASES[case], "vec_id long, vector array<long>")
    vectors = vectors.withColumns({"score": lit("mine"), "tile": lit("mine")})
    actual = top_k_inner_products(vectors, vectors, 4, block_rows=40)
    assert bag(actual) == bag(brute_force_top_k(CASES[case], 4))


def test_duplicate_candidates_are_ranked_separately(spark):
    vectors = spark.createDataFrame(
        [(1, [1]), (2, [5]), (2, [5])], ["vec_id", "vector"]
    )
    actual = top_k_inner_products(vectors.filter("vec_id = 1"), vectors, 3)
    assert bag(actual) == bag([(1, 1, 2, 5), (1, 2, 2, 5)])


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.random.default_rng(2).integers(-3, 4, (800, 8)).astype(float)
    vectors[[5, 6], :4] = 100
    query = np.ones((1, 8))
    candidate_mask = np.ones((1, 800), bool)
    ((depth, _, indices, scores),) = SortedLists(vectors).best(query, candidate_mask, 2)
    assert (depth, indices.tolist()) == (100, [5, 6])
    assert scores.tolist() == vectors[[5, 6]].sum(axis=1).tolist()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    vector = lit([0.5, -0.001, float("nan"), float("inf"), -float("inf")]).cast(
        "array<float>"
    )
    assert spark.range(1).select(quantize(vector)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_matches_sql_spec(spark, sample_dir):
    expected = run_sql(sample_dir, load_spec("nearest_embeddings"))
    assert bag(nearest_embeddings(spark, sample_dir)) == bag(expected)
