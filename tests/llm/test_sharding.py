"""Tests for extendible hash sharding against a recursive bucket-splitting reference."""

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.helpers import bag
from tests.llm.corpus import documents, make_edge_case_rows
from tillhouse.llm.sharding import assign_shards, write_shards


def expected_shards(rows, limit, prefix=1):
    """Return the expected ``(doc_id, shard_id, shard_depth)`` for each ``(doc_id, hash, size)``."""
    if (
        sum(size for *_, size in rows) <= limit
        or len({doc_hash for _, doc_hash, _ in rows}) == 1
    ):
        return [(doc_id, prefix, prefix.bit_length() - 1) for doc_id, *_ in rows]
    bit = 64 - prefix.bit_length()
    low, high = (
        [row for row in rows if row[1] >> bit & 1 == bit_value] for bit_value in (0, 1)
    )
    return expected_shards(low, limit, 2 * prefix) + expected_shards(
        high, limit, 2 * prefix + 1
    )


def make_sized_rows(spark, count):
    size_expr = "IF(id % 500 = 7, 5000, pmod(hash(id), 100))"
    return spark.range(count).selectExpr(
        "nullif(id % 1900, 3) AS doc_id", f"{size_expr} AS bytes"
    )


def collect_shard_assignments(df, limit):
    return assign_shards(df, limit, size=col("bytes")).drop("bytes").collect()


@pytest.mark.parametrize("limit", [1, 300, 4000, 10**6])
def test_only_oversized_buckets_are_split(shuffling_spark, limit):
    df = make_sized_rows(shuffling_spark, 2000)
    hashed_rows = df.select("doc_id", xxhash64("doc_id"), "bytes").collect()
    assert bag(collect_shard_assignments(df, limit)) == bag(
        expected_shards(hashed_rows, limit)
    )


def test_adding_data_moves_rows_only_to_descendant_shards(spark):
    before, after = (
        {
            row.doc_id: row
            for row in collect_shard_assignments(make_sized_rows(spark, n), 6000)
        }
        for n in (900, 1200)
    )
    splits = {
        key: after[key].shard_depth - row.shard_depth for key, row in before.items()
    }
    assert all(
        after[key].shard_id >> splits[key] == row.shard_id
        for key, row in before.items()
    )
    assert min(splits.values()) == 0 < max(splits.values())


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_write_shards_preserves_all_rows(spark, tmp_path, rows):
    docs = documents(spark, rows, clashing=True)
    written_df = write_shards(docs, f"{tmp_path}/out", 40_000)
    assert bag(written_df.drop("shard_id", "shard_depth")) == bag(docs)
    partition_dirs = {path.name for path in tmp_path.glob("out/shard_id=*")}
    assert partition_dirs == {
        f"shard_id={row.shard_id}" for row in written_df.collect()
    }
