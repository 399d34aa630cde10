"""Test that every prefix of a source mixture stays within one block of the target weights."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import bag
from tests.llm.corpus import documents, make_edge_case_rows
from tillhouse.llm import mixing, pfair
from tillhouse.operators import joins


def make_corpus(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return documents(
        spark, [(n, "text", None, x) for n, x in enumerate(sources)], clashing=True
    )


def assert_fair(stream, shares):
    counts, period = Counter(), sum(shares.values())
    for num_slots, source in enumerate(stream, 1):
        counts[source] += 1
        assert all(
            abs(counts[x] * period - share * num_slots) < period
            for x, share in shares.items()
        )


@given(st.lists(st.integers(0, 40), max_size=12))
def test_source_lag_stays_within_one_block(shares):
    schedule = list(pfair.earliest_deadline_first(shares, range(sum(shares)), []))
    assert len(schedule) == sum(shares)
    assert_fair([source for _, source, _ in schedule], dict(enumerate(shares)))


def reference_schedule(shares, num_slots):
    period, blocks = sum(shares), [0] * len(shares)
    for slot in range(num_slots):
        deadline, source, release = min(
            (
                math.ceil(Fraction((block + 1) * period, share)),
                source,
                block * period // share,
            )
            for source, (block, share) in enumerate(zip(blocks, shares))
            if share and block * period // share <= slot
        )
        yield source, blocks[source], release, deadline, slot
        blocks[source] += 1


@pytest.mark.parametrize(
    ("shares", "slots", "stretch_slots"),
    [
        ([10**20 * n**3 + 1 for n in range(1, 40)], 3000, 211),
        ([50, 0, 50, 7, 7, *[1] * 30], 45, 3),
    ],
    ids=["fine weights", "ties and short stretches"],
)
def test_parallel_schedule_matches_sequential_reference(
    spark, shares, slots, stretch_slots
):
    schedule = pfair.build_fair_schedule(spark, shares, slots, stretch_slots).collect()
    assert sorted(map(tuple, schedule)) == sorted(reference_schedule(shares, slots))


def test_weights_reduce_to_smallest_integer_shares():
    assert mixing.to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert mixing.to_integer_shares([0.3, 0.123456789]) == [100_000_000, 41_152_263]
    assert mixing.to_integer_shares([10**9, 7000, 3000]) == [10**6, 7, 3]


def test_high_precision_weights_are_applied_exactly(spark):
    weights = {"a": 1 / 3, "b": math.pi / 10, "c": 0.123456789, "d": 1e-30}
    docs = make_corpus(spark, a=300, b=900, c=300, d=3)
    rows = mixing.schedule_sources(docs, weights, block_documents=1).collect()
    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert len(rows) == 1503 and all(row.weight > 0 for row in rows)
    assert [row.position for row in selected] == list(range(len(selected)))
    assert sum(row.source == "a" for row in selected) == 300
    assert_fair(
        [row.source for row in selected],
        {x: Fraction(str(w)) for x, w in weights.items()},
    )


def test_mixture_is_fair_until_a_source_is_exhausted(shuffling_spark):
    docs = make_corpus(shuffling_spark, a=100, b=900, c=100, unwanted=5)
    weights = {"a": 0.5, "b": 0.3, "c": 0.2, "absent": 1}
    rows = mixing.schedule_sources(docs, weights, block_documents=4).collect()
    scheduled = sorted(
        (row for row in rows if row.source != "unwanted"), key=lambda x: x.position
    )
    assert len(rows) == 1105 and len({row.position for row in scheduled}) == 1100
    assert all(row.release <= row.slot < row.deadline for row in scheduled)

    selected = [row for row in scheduled if row.selected]
    assert [row.position for row in selected] == list(
        range(sum(row.selected for row in rows))
    )
    assert Counter(row.source for row in selected) == {"a": 100, "b": 60, "c": 40}
    assert_fair([row.source for row in selected[::4]], {"a": 5, "b": 3, "c": 2})

    mixed_df = mixing.mix_sources(docs.repartition(3), weights, block_documents=4)
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in selected
    ]


def test_tempering_downweights_only_large_sources(spark):
    docs = make_corpus(spark, big=324, a=40, b=20, c=16)
    weights = mixing.compute_tempered_weights(docs, block_documents=1)
    assert dict(weights.collect()) == {"big": 180, "a": 40, "b": 20, "c": 16}


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_weights_and_deadlines_are_correct_for_thousands_of_sources(
    shuffling_spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    # The mean source size is 4, so a 16-document source is weighted as 8 documents (4 blocks).
    sizes = {f"host{n:04}": 1 if n % 5 else 16 for n in range(5500)}
    shares = {source: 4 if size == 16 else 1 for source, size in sizes.items()}
    docs = make_corpus(shuffling_spark, **sizes)
    period = sum(shares.values())
    weights = mixing.compute_tempered_weights(docs, block_documents=2)
    rows = mixing.schedule_sources(docs, weights, block_documents=2).collect()

    assert len({row.position for row in rows}) == len(rows) == sum(sizes.values())
    for row in rows:
        share = Fraction(shares[row.source], period)
        assert row.weight == float(share)
        assert row.release == math.floor(row.block / share) <= row.slot
        assert row.deadline == math.ceil((row.block + 1) / share) > row.slot
    first_period_counts = Counter(
        row.source for row in rows if row.selected and row.slot < period
    )
    assert first_period_counts == {
        source: min(size, 8) for source, size in sizes.items()
    }


@pytest.mark.parametrize(
    "rows", [[("a", -1.0)], [("a", math.nan)], [("a", 1.0), ("a", 2.0)]]
)
def test_rejects_invalid_weights_table(spark, rows):
    weights = spark.createDataFrame(rows, "source string, weight double")
    with pytest.raises(ValueError, match="Weights must be"):
        mixing.schedule_sources(make_corpus(spark, a=1), weights)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_single_stream_preserves_all_rows(spark, rows):
    docs = documents(spark, rows, clashing=True)
    assert bag(mixing.mix_sources(docs, {None: 1})) == bag(docs)
    assert mixing.schedule_sources(
        docs, mixing.compute_tempered_weights(docs)
    ).count() == len(rows)
