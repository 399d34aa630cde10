"""Partitions a table into bounded-size shards by extendible hashing, using Spark SQL built-ins.

A bucket holds the rows that share a hash prefix, and only oversized buckets are split on the next
bit (Fagin et al., 1979). As the table grows, rows therefore move only from a shard to its two
children, and every other shard keeps its id and its keys.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    expr,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillhouse.llm.frames import materialize
from tillhouse.operators.joins import broadcast_if_small

MAX_SHARD_BYTES = 64 * 2**20
HASH_BITS = 62
# Number of split levels resolved in a single pass over the rows.
_BITS_PER_PASS = 8


class ShardDirectory(NamedTuple):
    """Maps hash prefixes to shards. A prefix is encoded as an integer with a leading 1 bit.

    ``slots`` has one row per prefix in use, mapping that ``slot`` to its ``shard_id``. The shard id
    is the prefix of ``shard_depth`` bits, so the slots of an unsplit bucket share a shard.
    Only oversized buckets get longer slots; ``depths`` lists the slot lengths in use.
    """

    slots: DataFrame
    depths: list[int]


def assign_shards(
    df: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard_id`` and ``shard_depth``, the shard's hash prefix length in bits.

    ``size`` is the row size in bytes and defaults to the byte length of ``text``; null counts as 0.
    A shard exceeds ``max_bytes`` only if it holds a single ``key`` and so cannot be split: either one
    oversized row or rows that share a key, including a null key. Empty input produces empty output.
    Existing ``shard_id`` and ``shard_depth`` columns are replaced, and all others are preserved.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 64 - HASH_BITS) + lit(1 << HASH_BITS)
    size = coalesce(octet_length("text") if size is None else size, lit(0)).cast("long")
    entries = df.select(key_hash.alias("hash"), size.alias("size"))
    slots, depths = build_directory(entries, max_bytes)
    candidate_slot = explode(
        array(*(shiftright(key_hash, HASH_BITS - depth) for depth in depths))
    )
    return (
        df.drop("shard_id", "shard_depth")
        .select(struct("*").alias("row"), candidate_slot.alias("slot"))
        .join(broadcast_if_small(slots, slots.count()), "slot")
        .select("row.*", "shard_id", "shard_depth")
    )


def write_shards(
    df: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id"
) -> DataFrame:
    """Assign shards, write Parquet partitioned by ``shard_id`` to a new ``path``, and read it back."""
    sharded_df = assign_shards(df, max_bytes, key)
    writer = sharded_df.hint("rebalance", "shard_id").write.partitionBy("shard_id")
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_directory(entries: DataFrame, max_bytes: int) -> ShardDirectory:
    """Split buckets of ``entries`` (``hash`` and ``size`` rows) until all fit within ``max_bytes``."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    entries = materialize(entries)
    levels, depths = [], []
    for start_depth in range(0, HASH_BITS, _BITS_PER_PASS):
        depths.append(min(start_depth + _BITS_PER_PASS, HASH_BITS))
        slot_entries = entries.withColumn(
            "slot", shiftright("hash", HASH_BITS - depths[-1])
        )
        level = materialize(
            _split_buckets(slot_entries, start_depth, depths[-1], max_bytes)
        )
        levels.append(level.filter("shard_id IS NOT NULL"))
        num_assigned, num_slots = level.agg(count("shard_id"), count("*")).first()
        if num_assigned == num_slots:
            break
        if num_assigned:
            oversized_slots = broadcast_if_small(
                level.filter("shard_id IS NULL"), num_slots - num_assigned
            )
            entries = materialize(
                slot_entries.join(oversized_slots, "slot", "left_semi").drop("slot")
            )
        else:
            del levels[-1], depths[-1]
    return ShardDirectory(reduce(DataFrame.unionByName, levels), depths)


def _split_buckets(
    entries: DataFrame, start_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Find each ``depth``-bit slot's shortest prefix, from ``start_depth`` bits, that needs no split."""
    slots = entries.groupBy("slot").agg(
        F.sum("size").alias("size"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes = slots.selectExpr(
        "*", f"explode(sequence({start_depth}, {depth})) AS depth"
    ).selectExpr("*", f"shiftright(slot, {depth} - depth) AS prefix")
    # Window partitions stay small: each prefix has at most 2**_BITS_PER_PASS slots.
    bucket_window = Window.partitionBy("prefix")
    has_single_key = F.min("low").over(bucket_window) == F.max("high").over(
        bucket_window
    )
    flagged = prefixes.withColumn(
        "whole", (F.sum("size").over(bucket_window) <= max_bytes) | has_single_key
    )
    return flagged.groupBy("slot").agg(
        expr("min(prefix) FILTER (WHERE whole) AS shard_id"),
        expr("min(depth) FILTER (WHERE whole) AS shard_depth"),
    )
