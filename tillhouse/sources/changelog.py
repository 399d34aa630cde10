"""Batch and streaming readers for a raw table's change log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillhouse.schemas import BATCH_ID, CHANGE_COLUMNS, extend_schema
from tillhouse.sources import folders

# Column that identifies a row's source file within a batch.
PART_ID = "part"
_PART_ID_SQL = f"xxhash64(_metadata.file_name, _metadata.file_size) AS {PART_ID}"


@dataclass(frozen=True)
class ChangeLog:
    """A change log in Parquet files matching ``pattern``, skipping batches up to ``starts_after``.

    Writers that cannot publish a batch atomically maintain a ``commits`` directory. A marker file
    named after a batch ID commits all batches up to and including that ID, and later batches are
    not read. Without that directory, the files received so far are treated as the complete batch.
    """

    spark: SparkSession
    pattern: str
    table_schema: StructType
    starts_after: int | None = None
    commits: str | None = None

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_parts().drop(PART_ID)

    def read_parts(self) -> DataFrame:
        """Read all committed batches, with a ``part`` column identifying the source file."""
        paths = folders.glob_paths(self.spark, self.pattern)
        df = folders.read_parquet(self.spark, paths, self.schema)
        df = filter_after_batch(
            df.selectExpr("*", _PART_ID_SQL if paths else f"0L {PART_ID}"),
            self.starts_after,
        )
        if self.commits is None:
            return df
        marker_paths = folders.glob_paths(
            self.spark, f"{folders.literal(self.commits)}/[0-9]*"
        )
        names = (path.rpartition("/")[2] for path in marker_paths)
        last_committed_id = max(
            (int(name) for name in names if name.isdigit()), default=None
        )
        return df.filter(col(BATCH_ID) <= lit(last_committed_id))

    def stream(self) -> DataFrame:
        """Stream changes as files arrive, for consumers that ignore batch boundaries."""
        reader = self.spark.readStream.schema(self.schema).options(
            **folders.MAX_FILE_AGE_OPTIONS
        )
        return filter_after_batch(reader.parquet(self.pattern), self.starts_after)

    def arrivals(self) -> DataFrame:
        """Return a stream for :meth:`whole_batches` that also triggers on new commit markers."""
        changes_df = self.stream().selectExpr("*", _PART_ID_SQL)
        if self.commits is None:
            return changes_df
        markers_df = folders.read_file_stream(self.spark, self.commits).selectExpr(
            f"length AS {PART_ID}"
        )
        return changes_df.unionByName(markers_df, allowMissingColumns=True)

    def whole_batches(
        self, micro_batch_df: DataFrame, last_applied_id: int | None
    ) -> DataFrame:
        """Return the changes ready to apply, including late rows of already applied batches."""
        if self.commits is None:
            return micro_batch_df
        late_df = micro_batch_df.filter(col(BATCH_ID) <= lit(last_applied_id))
        return filter_after_batch(self.read_parts(), last_applied_id).unionByName(
            late_df
        )

    @property
    def schema(self) -> StructType:
        """The table's columns followed by the change columns."""
        return extend_schema(self.table_schema, **CHANGE_COLUMNS)


def filter_after_batch(changes_df: DataFrame, batch_id: int | None) -> DataFrame:
    """Return changes from batches after ``batch_id``, or all changes if it is None."""
    return (
        changes_df if batch_id is None else changes_df.filter(col(BATCH_ID) > batch_id)
    )
