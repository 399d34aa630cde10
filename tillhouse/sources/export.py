"""Read-only source for a raw layer that an external system exports as Parquet.

The directory contains ``raw_<feed>.parquet``, the initial load of each feed, and the change logs
``order_changes.parquet``, ``order_item_changes.parquet`` and ``web_event_changes.parquet``. Each is
a single file or a directory of files. Semi-structured values are stored as JSON strings.

A system that writes a batch as multiple files also maintains a directory such as
``order_changes.commits``, and adds a marker named after the batch ID once the batch is complete.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import VARIANT, TEXT, Feed, build_schema
from tillhouse.sources import folders
from tillhouse.sources.changelog import ChangeLog


@dataclass(frozen=True)
class ExportSource:
    """Reader for the exported tables under ``root``."""

    spark: SparkSession
    root: str

    def pattern(self, name: str) -> str:
        """Return a table's glob pattern. File streams accept a single file only as a glob."""
        return f"{folders.literal(self.root)}/{{{name}}}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table ``name``, inferring the schema if none is given."""
        reader = (
            self.spark.read.schema(_with_json_as_text(schema))
            if schema
            else self.spark.read
        )
        return reader.parquet(folders.literal(f"{self.root}/{name}.parquet"))

    def load_number(self, _feed: Feed) -> int:
        """Return the ID of the current full load. Always 0, as exports are never reloaded."""
        return 0

    def first_load(self, feed: Feed) -> DataFrame:
        """Read the snapshot of the raw table as of the start of its change log."""
        return self.table(f"raw_{feed.name}", feed.raw)

    def stored_rows(self, feed: Feed) -> DataFrame:
        """Read the raw table as stored, which for an export is the initial load."""
        return self.first_load(feed)

    def change_log(self, feed: Feed) -> ChangeLog:
        """Return the log of changes to the raw table since the initial load."""
        path = f"{self.root}/{feed.log_name}"
        if not folders.exists(self.spark, f"{path}.parquet"):
            raise FileNotFoundError(f"{self.root} has no change log for {feed.name}.")
        commits_dir = (
            f"{path}.commits" if folders.exists(self.spark, f"{path}.commits") else None
        )
        return ChangeLog(
            self.spark, self.pattern(feed.log_name), feed.raw, commits=commits_dir
        )


def _with_json_as_text(schema: StructType) -> StructType:
    return build_schema(
        **{f.name: TEXT if f.dataType == VARIANT else f.dataType for f in schema}
    )
