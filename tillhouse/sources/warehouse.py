"""The warehouse directory where jobs store their tables and streaming checkpoints.

::

    history/<feed>      the initial load and change log batches of a mutable feed
    raw/<feed>          the current rows; for an append-only feed, also its history
    staging/<feed>      cleaned and typed rows
    marts/<name>        aggregates and other published results
    checkpoints/<name>  the checkpoint of each streaming query
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import FEEDS, Feed
from tillhouse.session import new_scratch_path
from tillhouse.sources import folders
from tillhouse.sources.changelog import ChangeLog
from tillhouse.sources.export import ExportSource
from tillhouse.sources.table import APPEND, FULL, ROWS, Table

# Metadata key for the ID of the last batch applied to a history or staging table.
BATCH_MARKER = "batch"


class RawLayer(Protocol):
    """Storage-independent interface to the raw tables and their change logs."""

    def load_number(self, feed: Feed, /) -> int:
        """Return a version number that changes on every full reload of the raw table."""

    def first_load(self, feed: Feed) -> DataFrame:
        """Return the snapshot of the raw table at the start of its change log."""

    def stored_rows(self, feed: Feed) -> DataFrame:
        """Return the raw table as stored."""

    def change_log(self, feed: Feed) -> ChangeLog:
        """Return the log of changes to the raw table since the initial load."""


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``. Implements :class:`RawLayer` for its raw tables."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at ``root``, defaulting to a new path in shared scratch storage."""
        return cls(spark, root or new_scratch_path(spark))

    def history(self, feed: Feed) -> Table:
        """Return a feed's history table: its initial load plus appended change log batches."""
        layer = "history" if feed.editable else "raw"
        return Table(self.spark, f"{self.root}/{layer}/{feed.name}", feed.raw)

    def raw(self, feed: Feed) -> Table:
        """Return the current raw table of a feed."""
        keys = feed.keys if feed.editable else ()
        return Table(self.spark, f"{self.root}/raw/{feed.name}", feed.raw, keys)

    def staging(self, feed: Feed) -> Table:
        """Return the staging table of a feed."""
        path = f"{self.root}/staging/{feed.name}"
        keys = feed.keys if feed.editable else ()
        return Table(self.spark, path, feed.staged, keys, feed.dated_by)

    def mart(self, name: str, schema: StructType, keys: Sequence[str] = ()) -> Table:
        """Return the mart table with the given name."""
        return Table(self.spark, f"{self.root}/marts/{name}", schema, keys)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the mart table ``name`` with ``df`` and read it back."""
        table = self.mart(name, df.schema)
        table.replace(df)
        return table.read()

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/checkpoints/{name}"

    def last_batch(self) -> int:
        """Return the latest batch ID in any raw table. All change logs share one ID sequence."""
        return max(self.history(feed).marks().get(BATCH_MARKER, 0) for feed in FEEDS)

    def load_number(self, feed: Feed) -> int:
        """Return a version number that changes on every full reload of the raw table."""
        return self.history(feed).replaced_in()

    def first_load(self, feed: Feed) -> DataFrame:
        """Return the snapshot of the raw table at the start of its change log."""
        full_loads = (v for v in self.history(feed).versions() if v.kind == FULL)
        return folders.read_parquet(
            self.spark, [f"{v.path}/{ROWS}" for v in full_loads], feed.raw
        )

    def stored_rows(self, feed: Feed) -> DataFrame:
        """Return the stored raw table, which in a warehouse includes every logged change."""
        table = self.raw(feed)
        if not table.exists() and self.history(feed).exists():
            raise FileNotFoundError(
                f"{table.path} was dropped; rebuild it from its history."
            )
        return table.read()

    def change_log(self, feed: Feed) -> ChangeLog:
        """Return the log of changes to the raw table since the initial load."""
        history = self.history(feed)
        load_batch_ids = (
            v.marks.get(BATCH_MARKER) for v in history.versions() if v.kind == FULL
        )
        batch_glob = f"{folders.literal(history.path)}/v*.{APPEND}*/{ROWS}"
        return ChangeLog(self.spark, batch_glob, feed.raw, next(load_batch_ids, None))


def open_raw_layer(spark: SparkSession, data_dir: str) -> RawLayer:
    """Open the raw layer in ``data_dir``, detecting whether it is a warehouse or an export."""
    layer_glob = f"{folders.literal(data_dir)}/{{history,raw}}"
    source_cls = Warehouse if folders.glob_paths(spark, layer_glob) else ExportSource
    return source_cls(spark, data_dir)
