"""Skew-resistant joins for inputs where one join key accounts for a large share of the rows.

A side is broadcast only if Spark's estimate or a row count shows it is small. Otherwise both sides
are shuffled. Hot keys are salted where skew is expected; elsewhere adaptive query execution (AQE)
splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr

from tillhouse.session import materialize

# Maximum row count for an explicit broadcast. Assumes rows have only a few small columns.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to narrow ``rows`` if ``count`` is at most ``BROADCAST_ROWS``.

    Spark overestimates the size of a filtered or aggregated input, and would only learn its actual
    size after shuffling the other side too.
    """
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def enable_skew_split(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide any partitioning by ``keys`` from the optimizer, leaving the data unchanged.

    AQE splits a skewed partition only if the join's shuffles are not shared. It silently skips the
    optimization when an upstream or downstream aggregation uses the same shuffle. Wrapping a join
    key in a no-op expression prevents that reuse.
    """
    return rows.withColumn(keys[0], expr(f"greatest(`{keys[0]}`, NULL)"))


def lookup(
    rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup_table`` aggregated to a few rows per key."""
    return enable_skew_split(
        rows.join(enable_skew_split(lookup_table, keys), list(keys), how), keys
    )


def join_dimension(rows: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows``, which are expected to have hot keys, to a narrow ``dimension``.

    A small dimension is broadcast. Otherwise each hot key is salted: its rows are split into one
    bucket per shuffle partition they would fill, and its dimension rows are replicated to each.
    """
    if dimension.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(dimension), key, "left")

    hot_keys = broadcast(_find_hot_keys(rows, key))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_bucket_counts = df.join(hot_keys, key, "left").fillna(1, "parts")
        return with_bucket_counts.withColumn("salt", expr(salt_sql)).drop("parts")

    # Include the partition id in the hash so even exact duplicates are spread across buckets.
    hashed_salt = (
        f"pmod(xxhash64({', '.join(rows.columns)}, spark_partition_id()), parts)"
    )
    all_salts = "explode(sequence(0L, parts - 1))"
    joined = add_salt(rows, hashed_salt).join(
        add_salt(dimension, all_salts), [key, "salt"], "left"
    )
    return joined.drop("salt")


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key appears in ``wanted``. Null keys never match."""
    return lookup(rows, wanted.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, unwanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose join key does not appear in ``unwanted``.

    Unlike SQL's ``NOT IN``, a null in ``unwanted`` excludes nothing.
    """
    return lookup(rows, unwanted.select(*keys).distinct(), keys, "left_anti").select(
        *rows.columns
    )


def null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on all columns of ``keys`` using null-safe equality."""
    renamed_keys = keys.toDF(*(f"wanted_{name}" for name in keys.columns))
    join_condition = " AND ".join(f"{name} <=> wanted_{name}" for name in keys.columns)
    return rows.join(renamed_keys, expr(join_condition), how)


def skew_left_join(rows: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join ``rows`` to ``right``, handling skewed keys on either side.

    AQE can split only the left side of a left join, but both sides of an inner join.
    """
    matched = enable_skew_split(rows, keys).join(
        enable_skew_split(right, keys), list(keys)
    )
    return matched.unionByName(anti_join(rows, right, keys), allowMissingColumns=True)


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return keys larger than an average shuffle partition, with salt bucket counts in ``parts``.

    There are always fewer such keys than shuffle partitions.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(rows.groupBy(key).count())
    num_buckets = ceil(
        col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    return materialize(
        key_counts.select(key, num_buckets.alias("parts")).filter("parts > 1")
    )
