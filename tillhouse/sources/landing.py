"""Readers for the landing zone, which stores incoming files in one directory per feed.

Two implementations expose the same views. ``file_name`` identifies a row's source file and
``place`` its position in that file. A view reads one directory, or all files if none is given.

- :class:`FolderLanding` reads a directory tree. Files are read in input splits, so a large file is
  distributed across many tasks. Filtering by file name prunes files without reading them.
- :class:`PackedLanding` reads files stored as rows of Parquet tables, which avoids the small files
  problem.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    split,
    struct,
    substr,
    unix_millis,
    url_decode,
)

from tillhouse.schemas import CUSTOMERS, TIMESTAMP_NTZ, TEXT, build_schema
from tillhouse.sources import folders
from tillhouse.sources.export import ExportSource
from tillhouse.sources.json_arrays import SEPARATOR, chunk_json_arrays
from tillhouse.sources.splits import rebalance

_PACKED_FILES_SCHEMA = build_schema(
    file_name=TEXT, modified_at=TIMESTAMP_NTZ, body=TEXT
)
_PACKED_NAMES_SCHEMA = build_schema(file_name=TEXT)
_PACKED_RECORDS_TABLE = f"landing_{CUSTOMERS.name}"

# Flags the single placeholder row emitted for an unreadable Parquet file.
UNREADABLE = "_unreadable"
_PARQUET_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE|PARQUET_TYPE"
)

# Maximum number of files passed to one reader. Larger deliveries are read in batches.
FILES_PER_READ = 20_000

# JSON files above this size are chunked at array element boundaries instead of being read whole.
LARGEST_WHOLE_DOCUMENT = 64 * 2**20


@dataclass(frozen=True, eq=False)
class PackedLanding:
    """Landing zone with text files in ``landing_files``, Parquet rows in ``landing_customers``."""

    export: ExportSource
    delivered: DataFrame | None = None
    wanted: Column | str = "true"

    def only(self, wanted: Column) -> "PackedLanding":
        """Return a copy that filters text files by a predicate on ``file_name``."""
        return replace(self, wanted=wanted)

    def listing(self) -> DataFrame:
        """List the name, size and modification time of each text file."""
        size = octet_length("body").cast("bigint").alias("size_bytes")
        return self._texts().select("file_name", size, "modified_at")

    def file_names(self, folder: str) -> DataFrame:
        """List the files in ``folder``, including those with no records."""
        if folder == CUSTOMERS.name:
            return self.parquet_records(folder).select("file_name").distinct()
        return self._texts(folder).select("file_name")

    def documents(self, folder: str | None = None) -> DataFrame:
        """Read the full ``body`` of each file."""
        return self._texts(folder).select("file_name", "body", lit(0).alias("place"))

    def lines(self, folder: str | None = None) -> DataFrame:
        """Read each file as one row per ``line``."""
        lines = posexplode(split("body", "\r?\n")).alias("place", "line")
        return rebalance(self._texts(folder).select("file_name", lines))

    def lines_after_header(self, folder: str | None = None) -> DataFrame:
        """Read each file as one row per ``line``, skipping its first line."""
        return self.lines(folder).filter("place > 0")

    def parquet_records(self, folder: str) -> DataFrame:
        """Read the Parquet records, inferring the schema."""
        df = self.export.table(f"landing_{folder}").withColumn(UNREADABLE, lit(False))
        if self.delivered is None:
            return df
        return df.join(
            self._texts(folder).select("file_name").distinct(), "file_name", "semi"
        )

    def arrivals(self, names: Sequence[str]) -> DataFrame:
        """Stream files as they land, covering at least the directories in ``names``."""
        reader = self.export.spark.readStream.options(**folders.MAX_FILE_AGE_OPTIONS)
        files_df = reader.schema(_PACKED_FILES_SCHEMA).parquet(
            self.export.pattern("landing_files")
        )
        if CUSTOMERS.name not in names:
            return files_df
        records_df = reader.schema(_PACKED_NAMES_SCHEMA).parquet(
            self.export.pattern(_PACKED_RECORDS_TABLE)
        )
        return files_df.unionByName(records_df, allowMissingColumns=True)

    def landed(
        self, names: Sequence[str], micro_batch_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the micro-batch's files if given, else all files :meth:`arrivals` would emit."""
        if micro_batch_df is not None:
            return micro_batch_df
        if CUSTOMERS.name not in names:
            return self._texts()
        return self._texts().unionByName(
            self.file_names(CUSTOMERS.name), allowMissingColumns=True
        )

    def in_parts(self, files: DataFrame, folder: str) -> Iterator["PackedLanding"]:
        """Yield a copy scoped to the given :meth:`landed` files, if any are in ``folder``."""
        batch = replace(self, delivered=files)
        if not batch._texts(folder).isEmpty():
            yield batch

    def _texts(self, folder: str | None = None) -> DataFrame:
        files_df = self.delivered
        if files_df is None:
            files_df = self.export.table("landing_files", _PACKED_FILES_SCHEMA)
        prefix = f"{folder}/" if folder else ""
        return files_df.filter(self.wanted).filter(col("file_name").startswith(prefix))


@dataclass(frozen=True, eq=False)
class FolderLanding:
    """Landing zone backed by the files under ``root``.

    A top-level file such as ``orders.csv`` or ``orders_monday.csv`` counts as part of ``orders/``.
    """

    spark: SparkSession
    root: str
    delivered: Sequence[str] | None = None
    wanted: Column | str = "true"

    def only(self, wanted: Column) -> "FolderLanding":
        """Return a copy that filters files by a predicate on ``file_name``."""
        return replace(self, wanted=wanted)

    def listing(self) -> DataFrame:
        """List the name, size and modification time of each file without opening it."""
        files_df = self._sizes().select(
            "file_name", "length", unix_millis("modificationTime")
        )
        # Spark lists zero-byte files but skips them when scanning.
        empty_files = (
            self.file_names().join(files_df, "file_name", "left_anti").toLocalIterator()
        )
        empty_stats = [
            (name, 0, folders.get_modification_time(self.spark, self._path(name)))
            for (name,) in empty_files
        ]
        schema = "file_name string, size_bytes long, millis long"
        return (
            self.spark.createDataFrame(empty_stats, schema)
            .union(files_df)
            .selectExpr(
                "file_name",
                "size_bytes",
                "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01') AS modified_at",
            )
        )

    def file_names(self, folder: str | None = None) -> DataFrame:
        """List the files in ``folder``, including zero-byte files and those with no records."""
        return folders.input_files(self._sizes(folder)).select(self._file_name("value"))

    def documents(self, folder: str | None = None) -> DataFrame:
        """Read the ``body`` of each JSON file, chunking large arrays into smaller ones."""
        is_large = col("_metadata.file_size") > LARGEST_WHOLE_DOCUMENT
        reader = (
            self.spark.read.format("text")
            .option("wholetext", True)
            .schema("body string")
        )
        start_position = expr("named_struct('split', 0L, 'row', 0L)")
        small_df = self._read(reader, folder, ~is_large).withColumn(
            "place", start_position
        )
        if self._sizes(folder).filter(col("length") > LARGEST_WHOLE_DOCUMENT).isEmpty():
            return small_df
        return small_df.unionByName(
            chunk_json_arrays(self._cut_at(SEPARATOR, folder, is_large))
        )

    def lines(self, folder: str | None = None) -> DataFrame:
        """Read each file as one row per ``line``."""
        line = regexp_replace("text", r"\r\z", "").alias("line")
        return self._cut_at("\n", folder).select("file_name", "place", line)

    def lines_after_header(self, folder: str | None = None) -> DataFrame:
        """Read each file as one row per ``line``, skipping its first line.

        Spark's CSV reader treats the first non-blank line as the header and drops lines containing
        only spaces. The first line has to be identified within the task to avoid a shuffle.
        """

        def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen_files: set[str] = set()
            for batch in batches:
                first_split_rows = np.flatnonzero(
                    batch["place"].field("split").to_numpy() == 0
                )
                names = batch["file_name"].take(first_split_rows).dictionary_encode()
                _, first_indices = np.unique(
                    names.indices.to_numpy(), return_index=True
                )
                keep_mask = np.ones(len(batch), bool)
                for name, idx in zip(
                    names.dictionary.to_pylist(), first_split_rows[first_indices]
                ):
                    keep_mask[idx] = name in seen_files
                    seen_files.add(name)
                yield batch.filter(keep_mask)

        lines_df = self.lines(folder)
        return lines_df.mapInArrow(drop_headers, lines_df.schema)

    def parquet_records(self, folder: str) -> DataFrame:
        """Read the Parquet records, inferring and merging the file schemas."""
        records_df = self.file_names(folder).limit(0).withColumn(UNREADABLE, lit(False))
        for batch in self.in_parts(self.file_names(folder), folder):
            records_df = _union_with_type_coercion(
                records_df, batch._read_parquet(folder)
            )
        return records_df

    def arrivals(self, _names: Sequence[str]) -> DataFrame:
        """Return a stream that triggers whenever a file lands, without opening the file."""
        return folders.read_file_stream(self.spark, self.root).select("path")

    def landed(
        self, _names: Sequence[str], _micro_batch_df: DataFrame | None = None
    ) -> DataFrame:
        """List all files, ignoring the micro-batch because streams emit no row for empty files."""
        return self.file_names()

    def in_parts(self, files: DataFrame, folder: str) -> Iterator["FolderLanding"]:
        """Yield a copy scoped to each batch of the :meth:`landed` files in ``folder``."""
        file_rows = files.filter(
            col("file_name").rlike(file_name_pattern(folder))
        ).toLocalIterator()
        while names := [row.file_name for row in islice(file_rows, FILES_PER_READ)]:
            yield replace(self, delivered=names)

    def _read_parquet(self, folder: str) -> DataFrame:
        """Read the delivered files together, bisecting recursively on read or schema errors."""
        try:
            reader = self.spark.read.format("parquet").option("mergeSchema", True)
            records_df = self._read(reader, folder)
            records_df.write.format("noop").mode("append").save()
            return records_df.withColumn(UNREADABLE, lit(False))
        except (PySparkException, Py4JJavaError) as error:
            if not _PARQUET_ERROR_PATTERN.search(str(error)):
                raise
        if len(self.delivered) == 1:
            return self.file_names(folder).withColumn(UNREADABLE, lit(True))
        halves = (replace(self, delivered=self.delivered[start::2]) for start in (0, 1))
        return _union_with_type_coercion(
            *(half._read_parquet(folder) for half in halves)
        )

    def _cut_at(
        self, separator: str, folder: str | None, predicate: Column | str = "true"
    ) -> DataFrame:
        """Split files on ``separator``, returning one row per ``text`` fragment."""
        reader = (
            self.spark.read.format("text")
            .option("lineSep", separator)
            .schema("text string")
        )
        split_offset = col("_metadata.file_block_start")
        row_id = monotonically_increasing_id()
        position = struct(split_offset.alias("split"), row_id.alias("row"))
        return self._read(reader, folder, predicate).withColumn("place", position)

    def _sizes(self, folder: str | None = None) -> DataFrame:
        return self._read(self.spark.read.format("binaryFile"), folder)

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _paths(self, folder: str) -> list[str]:
        """Return the file and directory paths to read for ``folder``."""
        if self.delivered is not None:
            return [self._path(name) for name in self.delivered]
        root_files = folders.glob_paths(
            self.spark, f"{folders.literal(self.root)}/{folder}{{,_*}}.*"
        )
        subdir = self._path(folder)
        return (
            [*root_files, subdir]
            if folders.has_files(self.spark, subdir)
            else root_files
        )

    def _read(
        self,
        reader: DataFrameReader,
        folder: str | None,
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Read the files in ``folder``, or all files, adding a ``file_name`` column."""
        paths = [
            folders.literal(path)
            for path in (self._paths(folder) if folder else [self.root])
        ]
        df = reader.option("recursiveFileLookup", True).load(paths).filter(predicate)
        return df.select(self._file_name("_metadata.file_path"), "*").filter(
            self.wanted
        )

    def _file_name(self, uri_col: str) -> Column:
        """Convert a file URI to a path relative to the root. ``+`` is literal in Spark's URIs."""
        path = url_decode(regexp_replace(uri_col, r"\+", "%2B"))
        relative_start = len(folders.absolute_path(self.spark, self.root)) + 2
        without_host = regexp_replace(path, "^[^/]*(//[^/]*)?", "")
        return substr(without_host, lit(relative_start)).alias("file_name")


Landing = PackedLanding | FolderLanding


def open_landing(spark: SparkSession, folder: str) -> Landing:
    """Open the landing zone in ``folder``, detecting its storage layout."""
    if folders.glob_paths(spark, f"{folders.literal(folder)}/landing_*.parquet"):
        return PackedLanding(ExportSource(spark, folder))
    return FolderLanding(spark, folder)


def file_name_pattern(folder: str) -> str:
    """Return a regex matching the names of files that belong to ``folder``."""
    return rf"^{folder}(/|\.|_[^/]*\.)"


def _union_with_type_coercion(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two DataFrames by name, casting columns with conflicting types to string."""
    left_types = dict(left.dtypes)
    conflicts = (
        name for name, dtype in right.dtypes if left_types.get(name, dtype) != dtype
    )
    casts = {name: col(f"`{name}`").cast("string") for name in conflicts}
    return left.withColumns(casts).unionByName(
        right.withColumns(casts), allowMissingColumns=True
    )
