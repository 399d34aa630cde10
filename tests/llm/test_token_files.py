"""Tests that token shards round-trip all token IDs and match naive best-fit packing."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import bag
from tests.llm.corpus import documents, make_edge_case_rows, random_text
from tests.llm.packing import count_gapless_sequences, expected_pieces
from tillhouse.llm.token_files import (
    best_fit,
    load_shard,
    read_segments,
    write_token_shards,
)
from tillhouse.llm.tokens import default_tokenizer_path


@given(st.lists(st.integers(1, 16)))
def test_best_fit_selects_tightest_bin(lengths):
    free_space = []
    for length, bin_index in zip(
        lengths, best_fit(np.array(lengths, int), 16).tolist()
    ):
        tightest_fit = min(
            (space for space in free_space if space >= length), default=16
        )
        free_space += [16] * (bin_index == len(free_space))
        assert free_space[bin_index] == tightest_fit
        free_space[bin_index] -= length


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_token_shards_round_trip_all_chunks(spark, tmp_path, rows):
    path = f"file://{tmp_path}/out"
    docs = documents(spark, rows, clashing=True)
    manifest = write_token_shards(
        docs, path, default_tokenizer_path(), 100, shard_text_bytes=40_000
    )
    segments = read_segments(manifest, path).collect()
    assert bag([(*x[:4], bytes(x.ids)) for x in segments]) == bag(
        expected_pieces(rows, 100)
    )
    placements = [((x.shard, x.sequence), x.offset, x.length) for x in segments]
    assert count_gapless_sequences(placements, 100) == sum(
        x.sequences for x in manifest.collect()
    )
    assert manifest.count() == (4 if rows else 0)


def test_position_ids_reset_for_each_segment(spark, tmp_path):
    docs = documents(spark, [(1, " a"), (2, " a" * 3), (3, " a" * 2)])
    (entry,) = write_token_shards(
        docs, str(tmp_path), default_tokenizer_path(), 6
    ).collect()
    shard = load_shard(f"{tmp_path}/{entry.shard}")
    a_id = shard.ids[0, 0]
    assert shard.ids.tolist() == [
        [a_id, a_id, a_id, 0, a_id, 0],
        [a_id, a_id, 0, 0, 0, 0],
    ]
    assert shard.cu_seqlens.tolist() == [0, 4, 6, 9, 12]
    assert shard.position_ids().tolist() == [[0, 1, 2, 3, 0, 1], [0, 1, 2, 0, 1, 2]]
    assert shard.segments["doc_id"].to_pylist() == [2, 1, 3]


def test_shard_files_are_independent_of_input_partitioning(spark, tmp_path):
    docs = documents(
        spark, [(doc_id, random_text(doc_id, doc_id % 9)) for doc_id in range(200)]
    )
    contents = []
    for num_partitions in (1, 5):
        output_dir = tmp_path / str(num_partitions)
        write_token_shards(
            docs.repartition(num_partitions),
            str(output_dir),
            default_tokenizer_path(),
            64,
            8000,
        )
        contents.append(
            [file.read_bytes() for file in sorted(output_dir.glob("shard-*/*"))]
        )
    assert contents[0] == contents[1] != []
