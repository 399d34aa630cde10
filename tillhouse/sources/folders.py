"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, a file stream skips files over a week older than the newest one it has seen, which
# would drop late-arriving files that retain their original modification time.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # Serialize the paths as "{uri,uri}" in the JVM to fetch them all in a single Py4J call.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    serialized = _java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return re.split(r",(?=[\w+.-]+:/)", serialized[1:-1])


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether any file exists at or under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.listFiles(hadoop_path, True).hasNext()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return the modification time of the file at ``path`` in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def input_files(df: DataFrame) -> DataFrame:
    """Return the input file URIs of ``df`` in a ``value`` column, including empty files."""
    spark = df.sparkSession
    array_seq_class = _java_class(spark, "scala.collection.immutable.ArraySeq")
    uris = array_seq_class.unsafeWrapArray(df._jdf.inputFiles())
    encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(uris, encoder).toDF(), spark)


def read_file_stream(spark: SparkSession, directory: str) -> DataFrame:
    """Stream the files under ``directory``. Files are opened only if ``content`` is selected."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.options(recursiveFileLookup=True, **MAX_FILE_AGE_OPTIONS).load(
        literal(directory)
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def read_parquet(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    base_path: str | None = None,
) -> DataFrame:
    """Read Parquet from literal paths. With no paths, return a DataFrame Spark knows is empty.

    If ``base_path`` is set, the paths may be partitions of different directories under it.
    """
    if paths:
        options = (
            {"basePath": base_path, "ignoreInvalidPartitionPaths": True}
            if base_path
            else {}
        )
        return (
            spark.read.schema(schema).options(**options).parquet(*map(literal, paths))
        )
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def write_partitioned(df: DataFrame, partition_col: str, output_dir: str) -> None:
    """Write ``df`` in one pass to new subdirectories named after the ``partition_col`` values."""
    spark = df.sparkSession
    df.write.partitionBy(partition_col).mode("append").parquet(output_dir)
    for path in glob_paths(spark, f"{literal(output_dir)}/{partition_col}=*"):
        publish_dir(spark, path, f"{output_dir}/{path.rpartition('=')[2]}")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}.")


def publish_dir(spark: SparkSession, temp_dir: str, path: str) -> None:
    """Rename a fully written directory to ``path`` so that it becomes visible atomically."""
    file_system, source = _resolve_hadoop_path(spark, temp_dir)
    _, target = _resolve_hadoop_path(spark, path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(
            f"Could not publish {path}; is another job writing to the same table?"
        )


def literal(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
