"""Aggregation on high-cardinality keys, which have about one distinct value per row.

Spark runs a partial aggregation in every task before the shuffle. On such keys this barely reduces
the data, and the task holds a hash table of all its rows. This module shuffles first, scaling the
partition count with the row count to bound per-task memory. Only hot keys are also pre-aggregated.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

# Target row count per task, assuming a few narrow columns.
ROWS_PER_TASK = 500_000

# A sketch with this many counters detects every key that accounts for at least 1% of the rows.
_SKETCH_COUNTERS = 1000


class PartitionLayout(NamedTuple):
    """Partitioning by ``key`` into ``tasks`` partitions. Each ``hot`` key alone would fill one."""

    key: str
    tasks: int
    hot: list


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Return a partition count for ``rows`` rows that keeps tasks small and uses every core."""
    return max(math.ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def plan_partition_layout(key: str, *tables: DataFrame) -> PartitionLayout:
    """Compute a shared layout for ``tables`` in one pass over their keys, using constant memory."""
    keys = reduce(DataFrame.union, (table.select(key) for table in tables))
    sketch = expr(f"approx_top_k(`{key}`, {_SKETCH_COUNTERS}, {_SKETCH_COUNTERS})")
    row_count, top_keys = keys.agg(F.count("*"), sketch).first()
    hot_keys = [value for value, count in top_keys if count > ROWS_PER_TASK]
    return PartitionLayout(
        key, estimate_partition_count(keys.sparkSession, row_count), hot_keys
    )


def aggregate_with_layout(
    layout: PartitionLayout, rows: DataFrame, group_cols: Sequence[str], *totals: Column
) -> DataFrame:
    """Compute ``totals`` per key and ``group_cols``, partitioned so key joins need no shuffle.

    Each aggregate must be aliased to its input column name and support re-aggregation, like sum or
    max. The layout only affects how the work is distributed, never the result.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(layout.key, *group_cols).agg(*totals)

    if layout.hot:
        key = col(layout.key)
        is_hot = coalesce(key.isin(layout.hot), key.isNull())
        pre_aggregated = aggregate(rows.filter(is_hot))
        rows = pre_aggregated.union(
            rows.filter(~is_hot).select(*pre_aggregated.columns)
        )
    return aggregate(rows.repartition(layout.tasks, layout.key))
