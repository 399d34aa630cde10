"""A versioned, partitioned Parquet table in which each version is committed by an atomic rename.

Spark cannot overwrite Parquet that it is reading, or write multiple outputs atomically. Each write
therefore goes to a temporary directory, which is renamed only once all outputs are complete::

    staging/orders/
        v000001.full/            rows/month=202608/piece=0/  rows/month=202609/piece=0/
        v000002.patch.batch-9/   rows/month=202609/piece=0/  changes/  quarantine/

A version contains only the partitions it modified, and the table consists of the latest copy of
each, so reads are plain scans. Commit markers (``marks``) in the directory name record the writer's
input offsets, and side outputs (``reports``) stored with the data describe the write. All of these
are committed atomically, so a failed job can resume without losing or duplicating data. A table
supports one writer at a time, and files are never overwritten or deleted.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from tillhouse.operators.joins import broadcast_if_small, null_safe_join
from tillhouse.operators.sieve import candidate_rows
from tillhouse.schemas import (
    ACTION,
    CHANGE_COLUMNS,
    BIGINT,
    DELETE,
    INSERT,
    TEXT,
    extend_schema,
)
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources import folders

logger = logging.getLogger(__name__)

FULL, APPEND, PATCH = "full", "append", "patch"
ROWS = "rows"
# Routing column that can redirect rows of an unkeyed table to a report.
OUTPUT = "output"

# Number of write tasks per ``piece`` partition. Limits the data rewritten when one row changes.
TASKS_PER_PARTITION = 8

CommitMarkers = Mapping[str, int]


class Version(NamedTuple):
    """A committed table version and its directory."""

    number: int
    kind: str
    marks: CommitMarkers
    path: str

    @classmethod
    def at(cls, path: str) -> "Version":
        """Parse version metadata from the name of the directory at ``path``."""
        number, kind, *marks = path.rpartition("/v")[2].split(".")
        pairs = (mark.split("-", 1) for mark in marks)
        return cls(int(number), kind, {name: int(value) for name, value in pairs}, path)


@dataclass(frozen=True)
class Table:
    """A table at ``path``, partitioned by month of ``dated_by`` and, if keyed, by ``piece``.

    Each write calls the ``wait`` hook immediately before committing.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    dated_by: str | None = None
    wait: Callable[[], None] | None = None

    def versions(self) -> list[Version]:
        """List versions from the last full refresh onward, oldest first. A new table has none."""
        paths = folders.glob_paths(self.spark, f"{folders.literal(self.path)}/v[0-9]*")
        versions = sorted(map(Version.at, paths), key=lambda version: version.number)
        start = max(
            (i for i, version in enumerate(versions) if version.kind == FULL), default=0
        )
        return versions[start:]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions())

    def latest(self) -> int:
        """Return the latest version number, or 0 for a new table."""
        return max((version.number for version in self.versions()), default=0)

    def replaced_in(self) -> int:
        """Return the version number of the last full refresh, or 0 if there is none."""
        return next(
            (version.number for version in self.versions() if version.kind == FULL), 0
        )

    def marks(self) -> CommitMarkers:
        """Return the commit markers of the latest version."""
        versions = self.versions()
        return versions[-1].marks if versions else {}

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read the current snapshot, pruning partitions for months before ``since``."""
        df = self._scan(self._partitions().values())
        if since and self.dated_by:
            df = df.filter(f"month >= {since:%Y%m}")
        return df.select(*self.schema.names)

    def last_month(self) -> datetime | None:
        """Return the start of the latest non-empty month in a month-partitioned table."""
        months = (
            (int(re.split("[=/]", name)[1]), x)
            for name, x in self._partitions().items()
        )
        for month, path in sorted(months, reverse=True):
            if folders.glob_paths(self.spark, f"{folders.literal(path)}/*"):
                return datetime(*divmod(month, 100), 1)
        return None

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows matching ``lookup_df``, with partition columns. May have false positives."""
        return materialize(
            candidate_rows(self._scan(self._partitions().values()), lookup_df)
        )

    def report(
        self, name: str, schema: StructType, after_version: int = 0
    ) -> DataFrame:
        """Read the report ``name`` from all versions, or only those after ``after_version``."""
        return folders.read_parquet(
            self.spark, self._below(name, after_version), schema
        )

    def changes_after(self, version: int) -> DataFrame:
        """Read the full rows deleted and inserted by patches after ``version``."""
        return self.report(
            "changes", extend_schema(self.schema, **{ACTION: TEXT}), version
        )

    def superseded(self) -> list[str]:
        """List superseded partition directories, which only in-flight readers still need."""
        return sorted(
            set(self._below(self._layout())) - set(self._partitions().values())
        )

    def replace(
        self, rows: DataFrame, marks: CommitMarkers | None = None, **reports: DataFrame
    ) -> None:
        """Fully refresh the table with ``rows``, discarding earlier commit markers and reports."""
        self._publish(FULL, self._draft(), self._placed(rows), marks, reports)

    def append(
        self, rows: DataFrame, marks: CommitMarkers | None = None, **reports: DataFrame
    ) -> None:
        """Append ``rows`` to the table."""
        self._publish(
            APPEND, self._draft(), self._placed(rows.hint("rebalance")), marks, reports
        )

    def patch(
        self,
        changes_df: DataFrame,
        marks: CommitMarkers | None = None,
        found: DataFrame | None = None,
        **reports: DataFrame,
    ) -> None:
        """Apply ``changes_df``: remove rows matching a DELETE key (null-safe) and add the INSERTs.

        If the rows for these keys were already looked up, pass them as ``found`` to avoid a rescan.
        """
        temp_dir = self._draft()
        partition_cols = self._partition_columns()
        delete_keys_df = changes_df.filter(col(ACTION) == DELETE).select(*self.keys)
        deletes_df = null_safe_join(
            self.find(delete_keys_df) if found is None else found,
            delete_keys_df,
            "semi",
        )
        inserts_df = self._placed(
            changes_df.filter(col(ACTION) == INSERT).hint("rebalance")
        )
        build_changeset(deletes_df.hint("rebalance"), inserts_df).write.parquet(
            f"{temp_dir}/changes"
        )

        schema = extend_schema(self._stored_schema(), **{ACTION: TEXT})
        written_df = folders.read_parquet(self.spark, [f"{temp_dir}/changes"], schema)
        deletes_df, inserts_df = (
            written_df.filter(col(ACTION) == x).drop(ACTION) for x in (DELETE, INSERT)
        )
        partition_name = concat_ws(
            "/", *(concat(lit(f"{c}="), c) for c in partition_cols)
        )
        deletes_by_partition = dict(
            deletes_df.groupBy(partition_name).count().collect()
        )
        matched_keys_df = broadcast_if_small(
            deletes_df.select(*self.keys), sum(deletes_by_partition.values())
        )
        retained_df = null_safe_join(
            self._scan(map(self._partitions().get, deletes_by_partition)),
            matched_keys_df,
            "anti",
        )
        self._publish(
            PATCH,
            temp_dir,
            retained_df.unionByName(inserts_df),
            marks,
            reports,
            deletes_by_partition,
        )

    def _partition_columns(self) -> list[str]:
        return [
            name
            for name, used in (("month", self.dated_by), ("piece", self.keys))
            if used
        ]

    def _layout(self) -> str:
        return "/".join([ROWS, *(f"{name}=*" for name in self._partition_columns())])

    def _stored_schema(self) -> StructType:
        return extend_schema(
            self.schema, **dict.fromkeys(self._partition_columns(), BIGINT)
        )

    def _below(self, pattern: str, after_version: int = 0) -> list[str]:
        """List paths matching ``pattern`` in versions after ``after_version``, oldest first."""
        paths = folders.glob_paths(
            self.spark, f"{folders.literal(self.path)}/v[0-9]*/{pattern}"
        )
        depth = pattern.count("/") + 1
        min_version = max(after_version + 1, self.replaced_in())
        versioned = sorted(
            (Version.at(path.rsplit("/", depth)[0]).number, path) for path in paths
        )
        return [path for version, path in versioned if version >= min_version]

    def _partitions(self) -> dict[str, str]:
        """Map each partition name to the directory containing its latest copy."""
        depth = len(self._partition_columns())
        return {
            "/".join(path.split("/")[-depth:]): path
            for path in self._below(self._layout())
        }

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return folders.read_parquet(
            self.spark, list(paths), self._stored_schema(), self.path
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Cast to the table schema, retain change or report columns, and assign new partitions."""
        casts = (
            f"CAST({x.name} AS {x.dataType.simpleString()}) {x.name}"
            for x in self.schema
        )
        extra_cols = (name for name in rows.columns if name not in self.schema.names)
        passthrough_cols = [
            c for c in extra_cols if c in CHANGE_COLUMNS or OUTPUT in rows.columns
        ]
        month_sql = (
            f"coalesce(year({self.dated_by}) * 100L + month({self.dated_by}), 101)"
        )
        piece_sql = (
            f"{self.latest() * 10**6}L + spark_partition_id() DIV {TASKS_PER_PARTITION}"
        )
        partition_exprs = {
            "month": f"{month_sql} AS month",
            "piece": f"{piece_sql} AS piece",
        }
        return rows.selectExpr(
            *casts,
            *passthrough_cols,
            *map(partition_exprs.get, self._partition_columns()),
        )

    def _draft(self) -> str:
        return f"{self.path}/draft-{uuid.uuid4().hex}"

    def _publish(
        self,
        kind: str,
        temp_dir: str,
        rows: DataFrame,
        marks: CommitMarkers | None,
        reports: Mapping[str, DataFrame],
        rewritten_partitions: Iterable[str] = (),
    ) -> None:
        next_version = self.latest() + 1
        marks = {**(self.marks() if kind != FULL else {}), **(marks or {})}
        labels = (f"{name}-{value:d}" for name, value in marks.items())
        path = ".".join([f"{self.path}/v{next_version:06d}", kind, *labels])

        def write_output(name: str) -> None:
            if name != ROWS:
                # Reports are sparse across many tasks, so rebalance to avoid writing small files.
                reports[name].hint("rebalance").write.parquet(f"{temp_dir}/{name}")
            elif OUTPUT in rows.columns:
                folders.write_partitioned(rows, OUTPUT, temp_dir)
            else:
                rows.write.partitionBy(self._partition_columns()).parquet(
                    f"{temp_dir}/{ROWS}"
                )

        run_in_parallel(self.spark, write_output, [ROWS, *reports])
        # A fully deleted partition needs an empty directory to supersede its previous copy.
        for name in rewritten_partitions:
            folders.make_dirs(self.spark, f"{temp_dir}/{ROWS}/{name}")
        if self.wait:
            self.wait()
        if self.latest() >= next_version:
            raise OSError(
                f"Another job wrote to {self.path} meanwhile; nothing was published."
            )
        folders.publish_dir(self.spark, temp_dir, path)
        logger.info("Published %s", path)


def build_changeset(delete_keys_df: DataFrame, inserts_df: DataFrame) -> DataFrame:
    """Build a changeset for :meth:`Table.patch` from keys to delete and rows to insert."""
    return inserts_df.withColumn(ACTION, lit(INSERT)).unionByName(
        delete_keys_df.withColumn(ACTION, lit(DELETE)), allowMissingColumns=True
    )
