"""Tests for frequent pair mining against brute-force enumeration of each group's pairs."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.helpers import bag, make_df
from tillhouse.operators import pairs
from tillhouse.operators.joins import lookup
from tillhouse.operators.pairs import frequent_pairs


@pytest.mark.parametrize("at_least", [1, 3])
def test_pair_counts_are_exact_when_groups_span_multiple_blocks(spark, at_least):
    rng = Random(at_least)
    groups = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 4, 5, 25]))) for _ in range(40)
    ]
    supports = Counter(member for group in groups for member in group)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    expected = [
        (*pair, *map(supports.get, pair), n)
        for pair, n in pair_counts.items()
        if n >= at_least
    ]

    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    memberships += rng.choices(memberships, k=60)
    actual = frequent_pairs(
        make_df(spark, "group int, member int", memberships), at_least, 4
    )
    assert bag(actual) == bag([(*row, len(groups)) for row in expected])


def test_pairs_that_cannot_reach_min_support_are_pruned_before_join(spark, monkeypatch):
    small_groups = [list(range(start, start + 4)) for start in range(0, 400, 4)]
    large_groups = [list(range(start, 400, 4)) for start in range(4)]
    groups = [*small_groups, *large_groups, [0, 4], [0, 4]]
    join_input_counts = []

    def lookup_spy(df, *args):
        if "shared" in df.columns:
            join_input_counts.append(df.count())
        return lookup(df, *args)

    monkeypatch.setattr(pairs, "lookup", lookup_spy)
    memberships = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    actual = frequent_pairs(make_df(spark, "group int, member int", memberships), 3)
    assert bag(actual) == {(0, 4, 4, 4, 3, len(groups)): 1}
    assert set(join_input_counts) == {1}


def test_large_group_is_counted_without_enumerating_all_pairs(spark):
    large_group_df = spark.range(100_000).selectExpr("0L AS group", "id AS member")
    small_group_df = make_df(spark, "group int, member int", [(1, 5), (1, 6)])
    singletons_df = spark.range(100_000).selectExpr("id + 2 AS group", "id AS member")
    actual = frequent_pairs(
        large_group_df.union(small_group_df).union(singletons_df), 2
    )
    assert bag(actual) == {(5, 6, 3, 3, 2, 100_002): 1}
