"""Tests for prefiltering a table by key with a Bloom filter."""

import pytest

from tests.helpers import bag, make_df
from tillhouse.operators.sieve import (
    BLOOM_FILTER_WORDS,
    candidate_rows,
    non_candidate_rows,
)


@pytest.mark.parametrize("words", [1, 16, BLOOM_FILTER_WORDS])
def test_no_false_negatives_at_any_filter_size(spark, words):
    rows = [(None if n % 50 == 0 else f"k{n % 400}", n % 3) for n in range(1000)]
    keys = [(None,), *((f"k{n}",) for n in range(100))]
    df = make_df(spark, "id, value int", rows)
    keys_df = make_df(spark, "id", keys)

    candidates = bag(candidate_rows(df, keys_df, words=words))
    assert bag([row for row in rows if row[:1] in keys]) <= candidates
    assert candidates + bag(non_candidate_rows(df, keys_df, words=words)) == bag(rows)


def test_false_positive_rate_is_about_one_percent_at_five_keys_per_word(spark):
    false_positives = candidate_rows(
        spark.range(10**6, 11 * 10**5), spark.range(5000), words=1024
    )
    assert false_positives.count() < 1500


def test_empty_key_set_rejects_all_rows(spark):
    df = spark.range(10)
    empty_keys_df = spark.range(0)
    assert candidate_rows(df, empty_keys_df).isEmpty()
    assert non_candidate_rows(df, empty_keys_df).count() == 10


def test_row_is_candidate_if_any_key_set_matches(spark):
    df = make_df(spark, "a, b", [("1", "x"), ("2", "y"), ("3", "z")])
    actual = candidate_rows(
        df, make_df(spark, "a", [("1",)]), make_df(spark, "b", [("y",)])
    )
    assert bag(actual) == bag([("1", "x"), ("2", "y")])
