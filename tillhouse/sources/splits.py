"""Repartitioning helpers that maintain parallelism when an input has too few splits."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillhouse.sources import folders

# Spark creates enough input splits once an input reaches either of these thresholds.
MIN_INPUT_FILES = 8
ENOUGH_BYTES_PER_CORE = 256 * 2**20


def rebalance(rows: DataFrame) -> DataFrame:
    """Distribute ``rows`` evenly across partitions to correct skew from uneven file sizes.

    Small inputs get one partition per core. Otherwise, Spark sizes the partitions by bytes.
    """
    return (
        rows.repartition(_default_parallelism(rows))
        if _has_few_input_splits(rows)
        else rows.hint("rebalance")
    )


def rebalance_if_needed(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` before expensive work, unless the input already has enough splits.

    A Parquet row group is read by a single task, which would otherwise parse all of its text.
    Micro-batches are always repartitioned because their input files are unknown.
    """
    if rows.isStreaming or _has_few_input_splits(rows):
        return rows.repartition(_default_parallelism(rows))
    return rows if rows.inputFiles() else rebalance(rows)


def _has_few_input_splits(rows: DataFrame) -> bool:
    files = rows.inputFiles()
    if not 0 < len(files) < MIN_INPUT_FILES:
        return False
    total_bytes = sum(folders.size(rows.sparkSession, unquote(file)) for file in files)
    return total_bytes < _default_parallelism(rows) * ENOUGH_BYTES_PER_CORE


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
