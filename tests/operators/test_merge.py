"""Tests for the multi-batch CDC merge against applying each batch sequentially."""

from collections import Counter
from random import Random

import pytest

from tests.helpers import bag, make_df, collect_rows
from tillhouse.operators.merge import merge_changes


def merged(spark, target, changes):
    """Run the merge and return the final rows, conflicts and net row count change per batch."""
    result = merge_changes(
        make_df(spark, "id, amount int", target),
        make_df(
            spark,
            "id, amount int, meta_action, meta_isupdate flag, batch_id int",
            changes,
        ),
        ["id"],
    )
    removed_keys = bag(result.removed_keys)
    rows = bag([row for row in target if row[:1] not in removed_keys]) + bag(
        result.added_rows
    )
    return rows, bag(result.conflicts), dict(collect_rows(result.growth))


def reference_merge(target, changes):
    rows, conflicts, row_count_deltas = list(target), Counter(), {}
    for batch in sorted({change[-1] for change in changes}):
        count_before = len(rows)
        for key in {change[0] for change in changes}:
            key_changes = [
                change[1:4]
                for change in changes
                if change[0] == key and change[-1] == batch
            ]
            match_count = sum(row[0] == key for row in rows)
            outcomes = {
                (amount,) for amount, *op in key_changes if op == ["INSERT", True]
            }
            outcomes |= {() for _, *op in key_changes if op == ["DELETE", False]}
            if not match_count:
                rows += [
                    (key, amount)
                    for amount, action, _ in key_changes
                    if action == "INSERT"
                ]
            elif len(outcomes) > 1:
                conflicts[key, batch] += 1
            elif outcomes:
                replacements = [
                    (key, amount) for amount in outcomes.pop()
                ] * match_count
                rows = [row for row in rows if row[0] != key] + replacements
        row_count_deltas[batch] = len(rows) - count_before
    return bag(rows), conflicts, row_count_deltas


def test_merge_handles_each_change_type(spark):
    target = [
        (key, 10)
        for key in ("deleted", "updated", "updated", "resent", "idle", "disputed")
    ]
    changes = [
        ("deleted", 10, "DELETE", False),
        ("updated", 10, "DELETE", True),
        ("updated", None, "INSERT", True),
        ("resent", 99, "INSERT", False),
        ("disputed", 1, "INSERT", True),
        ("disputed", 2, "INSERT", True),
        ("new", 1, "INSERT", False),
        ("new", 2, "INSERT", True),
        ("unknown", 10, "DELETE", False),
    ]
    rows, conflicts, _ = merged(spark, target, [(*change, 1) for change in changes])
    unchanged = [("resent", 10), ("idle", 10), ("disputed", 10)]
    assert rows == bag(
        [*unchanged, ("updated", None), ("updated", None), ("new", 1), ("new", 2)]
    )
    assert conflicts == {("disputed", 1): 1}


@pytest.mark.parametrize("changes_per_key", [2, 12])
def test_merge_matches_sequential_reference_on_random_changes(spark, changes_per_key):
    choice = Random(changes_per_key).choice
    keys = [f"k{n}" for n in range(150)]
    amounts = [None, 1, 2]
    target = [(choice(keys), choice(amounts)) for _ in keys]
    changes = [
        (
            choice(keys),
            choice(amounts),
            choice(["INSERT", "DELETE"]),
            choice([True, False]),
            choice(range(6)),
        )
        for _ in range(changes_per_key * len(keys))
    ]
    assert merged(spark, target, changes) == reference_merge(target, changes)
