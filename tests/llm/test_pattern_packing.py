"""Test that pattern packing places each piece once, in a near-minimal number of sequences."""

import zlib
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tests.helpers import bag
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, make_edge_case_rows
from tests.llm.packing import count_gapless_sequences, expected_pieces
from tillhouse.llm import packing_plan
from tillhouse.llm.jobs import pack_documents
from tillhouse.llm.pattern_packing import pack_by_patterns


def test_enumerates_all_patterns_that_fill_a_sequence():
    expected = {
        x for x in combinations_with_replacement(range(12, -1, -1), 3) if sum(x) == 12
    }
    assert sorted(packing_plan.enumerate_patterns(12, 3, 12)) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_fitted_repeats_satisfy_kkt_conditions(seed):
    patterns = np.array(list(packing_plan.enumerate_patterns(24, 3, 24)))
    demand = np.random.default_rng(seed).integers(0, 500, 25)
    weights = np.arange(25) / 24
    repeats = packing_plan.fit_repeats(patterns, demand, weights)
    pattern_matrix = weights * np.array(
        [np.bincount(pattern, minlength=25) for pattern in patterns]
    )
    gradient = pattern_matrix @ (repeats @ pattern_matrix - weights * demand)
    assert repeats.min() >= 0 and gradient.min() > -1e-5
    assert np.allclose(gradient[repeats > 0], 0, atol=1e-5)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**10), min_size=1, max_size=40))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    slots_by_length = Counter()
    for layout in packing_plan.plan_packing(np.array([0, *counts]), classes=12):
        assert layout.repeats > 0 and 0 < layout.used <= len(counts)
        for length, copies in layout.contents:
            slots_by_length[length] += copies * layout.repeats
    assert slots_by_length == Counter(dict(enumerate(counts, 1)))


def test_pattern_packing_uses_fewer_sequences_than_greedy():
    histogram = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101)
    greedy_count = sum(
        layout.repeats for layout in packing_plan.pack_residuals(histogram, [])
    )
    fitted_count = sum(
        layout.repeats for layout in packing_plan.plan_packing(histogram, depth=4)
    )
    assert (greedy_count, fitted_count) == (1100, 900)


def test_handles_skewed_lengths_and_preserves_extra_columns(shuffling_spark):
    pieces_df = shuffling_spark.range(6000).select(
        expr("id % 5000 AS doc_id"),
        lit(0).alias("piece"),
        expr("IF(id % 3 = 0, 100, pmod(hash(id), 300) + 1) AS length"),
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, "offset")),
    )
    packed_df = pack_by_patterns(pieces_df, 512)
    assert bag(packed_df.drop("sequence_id", "offset")) == bag(pieces_df.drop("offset"))
    placements = packed_df.select("sequence_id", "offset", "length").collect()
    assert (
        count_gapless_sequences(placements, 512)
        <= 1.005 * sum(x.length for x in placements) / 512
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_packs_documents_without_losing_tokens(spark, tmp_path, rows):
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")
    packed = pack_documents(spark, str(tmp_path)).collect()
    expected = [
        (*piece, zlib.crc32(token_ids))
        for *piece, token_ids in expected_pieces(rows, 2048)
    ]
    assert bag([row[:5] for row in packed]) == bag(expected)
    count_gapless_sequences([(x.sequence_id, x.offset, x.length) for x in packed], 2048)


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_by_patterns(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
