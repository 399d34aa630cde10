"""Inputs are rebalanced only when Spark's default file splits would leave cores idle."""

from pyspark.sql.functions import spark_partition_id

from tests.helpers import bag
from tillhouse.sources import splits


def make_multi_file_table(spark, base_dir, num_files):
    spark.range(0, 1000, 1, num_files).write.parquet(f"{base_dir}/100% rows")
    return spark.read.parquet(f"{base_dir}/100% rows")


def test_single_small_file_is_repartitioned_across_all_cores(spark, tmp_path):
    partition_sizes = bag(
        splits.rebalance_if_needed(make_multi_file_table(spark, tmp_path, 1)).select(
            spark_partition_id()
        )
    )
    assert (len(partition_sizes), partition_sizes.total()) == (
        spark.sparkContext.defaultParallelism,
        1000,
    )


def test_many_files_are_not_shuffled(spark, tmp_path):
    df = make_multi_file_table(spark, tmp_path, splits.MIN_INPUT_FILES)
    assert splits.rebalance_if_needed(df) is df


def test_single_large_file_is_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(splits, "ENOUGH_BYTES_PER_CORE", 1)
    df = make_multi_file_table(spark, tmp_path, 1)
    assert splits.rebalance_if_needed(df) is df


def test_partition_count_scales_with_size_for_large_inputs(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "50k")
    df = make_multi_file_table(session, tmp_path, splits.MIN_INPUT_FILES)

    def count_partitions(copies):
        exploded_df = df.selectExpr("id", f"explode(sequence(1, {copies}))").selectExpr(
            "xxhash64(*)"
        )
        rebalanced_df = splits.rebalance(exploded_df).withColumn(
            "task", spark_partition_id()
        )
        return len(rebalanced_df.toArrow()["task"].unique())

    assert (
        count_partitions(1)
        < spark.sparkContext.defaultParallelism
        < count_partitions(200)
    )
