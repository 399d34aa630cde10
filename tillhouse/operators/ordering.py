"""Running calculations over ordered data that is too large for a single task.

A window function processes each window partition in one task. These operators instead
range-partition the rows into partitions of similar size, so a hot key, or the whole table, spans
many partitions. Each partition is computed independently and then combined with a one-row summary
of the preceding partitions. There is one summary per shuffle partition regardless of data size,
which bounds both the window over the summaries and their broadcast.

Rows that tie on all sort columns land in the same partition, so callers aggregate ties first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.session import materialize


def add_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running total for each named amount, up to and including the current row.

    The grand total is also added, as ``<name>_overall``. Amounts must not be null.
    """
    partitioned = _range_partition(df, order_by)
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries = (
        partitioned.groupBy("slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "slice",
            *(
                F.sum(name).over(_preceding_slices_window()).alias(f"{name}_carried")
                for name in amounts
            ),
            *(
                F.sum(name).over(global_window).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(broadcast(summaries), "slice")
        .withColumns(
            {
                name: expr(f"coalesce({name} + {name}_carried, {name})")
                for name in amounts
            }
        )
        .drop("slice", *(f"{name}_carried" for name in amounts))
    )


def add_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the last non-null ``value_col`` in preceding rows with the same key."""
    partitioned = _range_partition(df, [key, *order_by])
    summaries = (
        partitioned.groupBy("slice")
        .agg(
            F.max(
                when(
                    isnotnull(value_col),
                    struct(*_deduplicate_names(key, *order_by, value_col)),
                )
            ).alias("last")
        )
        .select(
            "slice", F.max("last").over(_preceding_slices_window()).alias("carried")
        )
    )
    preceding_window = (
        Window.partitionBy("slice", key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_value = when(
        col("carried")[key].eqNullSafe(col(key)), col("carried")[value_col]
    )
    return (
        partitioned.withColumn(
            output_col, last(value_col, ignorenulls=True).over(preceding_window)
        )
        .join(broadcast(summaries), "slice")
        .withColumn(output_col, coalesce(output_col, carried_value))
        .drop("slice", "carried")
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``slice``.

    The result is materialized because Spark resamples the range bounds on each evaluation.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def _preceding_slices_window() -> WindowSpec:
    return Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)


def _deduplicate_names(*names: str) -> list[str]:
    return list(dict.fromkeys(names))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark applies limits of up to 1000 in every task before the shuffle, so a skewed group shuffles
    no more rows than any other.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
