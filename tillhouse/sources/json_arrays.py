"""Chunk JSON array files of any size into smaller arrays, without loading a whole file in one task.

The text is first split into fragments at every ``},``. Whether a separator falls between top-level
elements depends on the preceding quotes and brackets. Each input split counts these locally for
both possible start states, inside or outside a string, and per-split aggregates then determine the
actual state. Fragments are rejoined at every separator that is not a top-level boundary.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    when,
)

from tillhouse.session import materialize

SEPARATOR = "},"
_SPLIT_KEYS = ["file_name", "split"]


def chunk_json_arrays(fragments_df: DataFrame) -> DataFrame:
    """Reassemble each file's ``text`` fragments into JSON chunks containing the same elements.

    A file is well-formed if and only if all its chunks are. A non-array file stays a single chunk.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    file_window = Window.partitionBy("file_name").orderBy("split")
    unescaped = concat(regexp_replace("text", r"(?s)\\.", ""), lit(SEPARATOR))
    quote_count = regexp_count(unescaped, lit('"'))
    counts_df = fragments_df.withColumns(
        {"split": col("place.split"), "quotes": quote_count}
    )
    counts_df = counts_df.withColumn("odd", _sum_preceding("quotes", split_window) % 2)
    # step0 and depth0 assume the split starts outside a string; step1 and depth1, inside one.
    for state in (0, 1):
        prefix = when(col("odd") == state, "").otherwise('"')
        counts_df = counts_df.withColumn(
            f"step{state}", _nesting_depth_delta(concat(prefix, unescaped))
        )
    depths = {
        f"depth{state}": _sum_preceding(f"step{state}", split_window)
        for state in (0, 1)
    }
    counts_df = materialize(counts_df.withColumns(depths))

    start_states_df = (
        counts_df.groupBy(*_SPLIT_KEYS)
        .agg(*(F.sum(name).alias(name) for name in ("quotes", "step0", "step1")))
        .withColumn("inside", _sum_preceding("quotes", file_window) % 2)
        .withColumn("step", expr("IF(inside = 0, step0, step1)"))
        .select(
            *_SPLIT_KEYS, "inside", _sum_preceding("step", file_window).alias("depth")
        )
    )
    is_top_level = expr("odd = inside AND depth + IF(inside = 0, depth0, depth1) = 1")
    boundary = when(is_top_level & col("text").rlike(r"^\s*\{"), col("place"))
    boundaries_df = counts_df.join(start_states_df, _SPLIT_KEYS).select(
        *_SPLIT_KEYS, "place", "text", boundary.alias("cut")
    )
    split_boundaries_df = (
        boundaries_df.groupBy(*_SPLIT_KEYS)
        .agg(F.max("cut").alias("cut"))
        .select(
            *_SPLIT_KEYS,
            F.max("cut").over(_preceding_rows_window(file_window)).alias("carried"),
            F.max("cut").over(Window.partitionBy("file_name")).alias("last_cut"),
        )
    )
    text = array_join(
        array_sort(collect_list(struct("place", "text")))["text"], SEPARATOR
    )
    return (
        boundaries_df.join(split_boundaries_df, _SPLIT_KEYS)
        .withColumn("cut", coalesce(F.max("cut").over(split_window), "carried"))
        .groupBy("file_name", "cut", "last_cut")
        .agg(text.alias("text"), F.min("place").alias("place"))
        .selectExpr(
            "file_name",
            "IF(cut IS NULL, '', '[') || text || IF(cut <=> last_cut, '', '}]') AS body",
            "place",
        )
    )


def _nesting_depth_delta(text: Column) -> Column:
    stripped = regexp_replace(text, '"[^"]*"?', "")
    return regexp_count(stripped, lit(r"[\[{]")) - regexp_count(stripped, lit(r"[\]}]"))


def _sum_preceding(col_name: str, window: WindowSpec) -> Column:
    return coalesce(F.sum(col_name).over(_preceding_rows_window(window)), lit(0))


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
