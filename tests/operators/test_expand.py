"""Tests for exploding counts into rows and evaluating column expressions only once."""

from pyspark.sql.functions import expr, spark_partition_id

from tests.helpers import bag, get_executed_plan, make_df
from tillhouse.operators.expand import (
    with_columns_evaluated_once,
    explode_range,
    repeat_rows,
)


def test_rows_are_repeated_by_their_count(spark):
    df = make_df(spark, "id, copies int", [("a", 2), ("b", 0), ("c", -1), (None, 1)])
    assert bag(repeat_rows(df, "copies")) == {("a",): 2, (None,): 1}


def test_explode_range_distributes_large_range_across_partitions(spark):
    exploded_df = explode_range(make_df(spark, "n int", [(95,)]), "n", piece_rows=10)
    assert bag(exploded_df) == bag([(n,) for n in range(1, 96)])
    assert max(bag(exploded_df.select(spark_partition_id())).values()) <= 20


def test_filters_do_not_reevaluate_expensive_column(spark, capsys):
    hashed_df = with_columns_evaluated_once(
        spark.range(5), digest=expr("md5(string(id))")
    )
    assert (
        get_executed_plan(
            hashed_df.filter("digest > '1' AND digest < 'f'"), capsys
        ).count("md5")
        == 1
    )
