"""Generator-based operators for expanding rows by count and evaluating expensive columns once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, inline, struct

# Maximum number of rows that one input row expands to within a task.
CHUNK_ROWS = 100_000


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it, so a JSON value would
    be reparsed for each rule that checks it. A generator blocks this predicate pushdown.
    """
    struct_column = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_columns = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_columns, inline(array(struct_column)))


def explode_range(
    df: DataFrame, count_col: str, piece_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a one-based index.

    Large counts are first split into chunks, which are repartitioned across the cluster.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unchunked = df.filter(f"{count_col} BETWEEN 1 AND {piece_rows}").selectExpr(
        "*", "1L AS piece_start"
    )
    chunked = (
        df.filter(f"{count_col} > {piece_rows}")
        .selectExpr(
            "*", f"explode(sequence(1L, {count_col}, {piece_rows})) AS piece_start"
        )
        .repartition(num_partitions)
    )
    indices = expr(
        f"sequence(piece_start, least({count_col}, piece_start + {piece_rows - 1}))"
    )
    return (
        unchunked.unionByName(chunked)
        .withColumn(count_col, explode(indices))
        .drop("piece_start")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts below 1 produce no rows."""
    return explode_range(df, count_col).drop(count_col)
