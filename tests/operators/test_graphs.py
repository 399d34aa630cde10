"""Tests for graph algorithms against known results and a dense matrix reference."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.helpers import make_df, collect_rows
from tillhouse.operators.graphs import connected_components, page_rank


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = Random(1).sample([f"n{n:03}" for n in range(400)], 400)
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, *ring]),
        ("alone", "alone"),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    ]
    assert sorted(
        collect_rows(connected_components(make_df(spark, "a, b", edges)))
    ) == sorted(expected)


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_power_iteration(spark, iterations):
    weights = np.random.default_rng(1).choice([0, 0, 0, 1, 5], (12, 12))
    weights[:3], weights[:, -2:] = 0, 0
    out_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    expected = np.full(12, 1 / 12)
    for _ in range(iterations):
        expected = 0.15 / 12 + 0.85 * expected @ (
            out_weights / out_weights.sum(axis=1, keepdims=True)
        )

    nodes = make_df(spark, "node int", [(n,) for n in range(12)])
    edges = [
        (*endpoints, weight) for endpoints, weight in np.ndenumerate(weights) if weight
    ]
    edges = make_df(spark, "source int, target int, weight int", edges)
    scores = collect_rows(page_rank(nodes, edges, iterations, 0.85))
    assert dict(scores) == pytest.approx(dict(enumerate(expected)))
