"""Spark session setup and helpers for checkpointing, caching and running jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# None of these settings affect query results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark averages block sizes above 2000 shuffle partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prevent long-running streams from filling the checkpoint directory with intermediate results.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tables are read as lists of partition directories; a few hundred do not need a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A micro-batch runs many short queries; these three settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without one; it is given a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillhouse-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run the independent Spark jobs ``func(item)`` concurrently and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_with_ordered_commit(
    spark: SparkSession,
    func: Callable[[Item, Callable[[], None]], None],
    items: Iterable[Item],
) -> None:
    """Run ``func(item, wait)`` concurrently, for jobs where only the final step must run in order.

    ``wait()`` blocks until the jobs for all earlier items finish, and raises if any of them failed.
    """

    def wait_for(dependencies: Iterable[Future]) -> None:
        for future in dependencies:
            future.result()

    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:
        for item in items:
            wait = partial(wait_for, tuple(futures))
            futures.append(
                pool.submit(inheritable_thread_target(spark)(func), item, wait)
            )
    wait_for(futures)
