"""Pack token ids with best-fit decreasing and write them as memory-mappable training matrices.

A shard is a directory of four files:

- ``ids.npy``: one right-padded row of token ids per sequence;
- ``cu_seqlens.npy``: cumulative segment lengths of the flattened matrix, starting at 0, as expected
  by variable-length attention. A row's padding counts as a separate segment;
- ``position_resets.npy``: a bit-packed mask over the matrix, set where the position id resets to 0;
- ``segments.parquet``: the document id, chunk index and start offset of each non-padding segment.
"""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from tillhouse.llm.batches import to_binary_array, counts_to_offsets, get_utf8_buffers
from tillhouse.llm.tokens import (
    SEQUENCE_LENGTH,
    smallest_token_dtype,
    tokenize_and_chunk,
)

SHARD_TEXT_BYTES = 16 * 2**20
PAD_ID = 0
MANIFEST_SCHEMA = "shard string, sequences long, segments long, tokens long"
SEGMENTS_SCHEMA = (
    "doc_id long, piece int, start long, length long, "
    "shard string, sequence long, offset long, ids binary"
)


class Shard(NamedTuple):
    """The contents of one shard."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray
    segments: pa.Table

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment, with the same shape as ``ids``."""
        columns = np.arange(self.ids.shape[1], dtype=np.int32)
        resets = np.unpackbits(self.position_resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(resets * columns, axis=1)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenize and chunk ``docs``, write shards under a new ``path``, and return the manifest.

    Chunks are hash-partitioned into groups of about ``shard_text_bytes`` of text. Each group is a
    representative sample of thousands of lengths, so it packs as tightly as the full corpus would.
    Task retries are idempotent, and the manifest is written last, so it lists only complete shards.

    ``path`` must be an absolute path or URI accessible to every executor. Null and empty texts
    produce only the end-of-document id. Duplicate rows and rows with null ids are kept, empty input
    produces an empty manifest, and extra columns are ignored.
    """
    token_dtype = smallest_token_dtype(tokenizer_file)
    doc_bytes = coalesce(octet_length(col("text").cast("string")), lit(0)) + 64
    num_shards = (docs.agg(F.sum(doc_bytes)).first()[0] or 0) // shard_text_bytes + 1

    def write_shard(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        shard_name = f"shard-{key[0].as_py():08d}"
        shard = pack_pieces(chunks, capacity, token_dtype)
        _save_shard(shard, f"{path}/{shard_name}")
        stats = [len(shard.ids), len(chunks), chunks["length"].to_numpy().sum()]
        column_names = ["shard", "sequences", "segments", "tokens"]
        return pa.table([[shard_name], *([stat] for stat in stats)], names=column_names)

    shard_id = pmod(xxhash64("doc_id", "piece", "ids"), lit(num_shards))
    chunks = tokenize_and_chunk(docs, tokenizer_file, capacity, token_dtype).withColumn(
        "group", shard_id
    )
    chunks.groupBy("group").applyInArrow(write_shard, MANIFEST_SCHEMA).write.parquet(
        f"{path}/manifest"
    )
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")


def read_segments(manifest: DataFrame, path: str) -> DataFrame:
    """Read every chunk from the shards under ``path``, with its location and 32-bit token ids."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["shard"].to_pylist()):
            shard = load_shard(f"{path}/{name}")
            segment_tokens = to_binary_array(shard.ids.astype("<u4"), shard.cu_seqlens)
            for segments in shard.segments.to_batches(max_chunksize=1024):
                indices = segments["segment"].to_numpy()
                starts, ends = shard.cu_seqlens[[indices, indices + 1]].astype(np.int64)
                sequence, offset = np.divmod(starts, shard.ids.shape[1])
                yield pa.record_batch(
                    {
                        **{
                            column: segments[column]
                            for column in ("doc_id", "piece", "start")
                        },
                        "length": ends - starts,
                        "shard": pa.repeat(name, len(indices)),
                        "sequence": sequence,
                        "offset": offset,
                        "ids": segment_tokens.take(indices),
                    }
                )

    num_partitions = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        manifest.select("shard")
        .repartition(num_partitions)
        .mapInArrow(read_shards, SEGMENTS_SCHEMA)
    )


def load_shard(shard_dir: str) -> Shard:
    """Load the shard stored in ``shard_dir``."""
    file_system, root = fs.FileSystem.from_uri(shard_dir)

    def read_file(name: str) -> pa.BufferReader:
        with file_system.open_input_stream(f"{root}/{name}") as stream:
            return pa.BufferReader(stream.read())

    arrays = (np.load(read_file(f"{name}.npy")) for name in Shard._fields[:-1])
    return Shard(
        *arrays, pq.ParquetFile(read_file("segments.parquet")).read(use_threads=False)
    )


def pack_pieces(chunks: pa.Table, capacity: int, token_dtype: str) -> Shard:
    """Pack chunks with best-fit decreasing. The result is independent of input order."""
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "start", "ids")]
    longest_first = pc.sort_indices(
        chunks, [("length", "descending"), *tie_breakers]
    ).to_numpy()
    lengths = chunks["length"].to_numpy()
    rows = best_fit(lengths[longest_first], capacity)
    order = longest_first[np.argsort(rows, kind="stable")]
    rows = np.sort(rows)
    lengths = lengths[order]

    row_lengths = np.bincount(rows, weights=lengths).astype(np.int64)
    ids = np.full((len(row_lengths), capacity), PAD_ID, token_dtype)
    token_bytes, _ = get_utf8_buffers(chunks["ids"].take(order).combine_chunks())
    ids[np.arange(capacity) < row_lengths[:, None]] = token_bytes.view(token_dtype)

    starts = (
        rows * capacity
        + counts_to_offsets(lengths)[:-1]
        - counts_to_offsets(row_lengths)[rows]
    )
    boundaries = np.unique(np.concatenate([starts, starts + lengths, [ids.size]]))
    resets = np.zeros(ids.shape, bool)
    resets.flat[boundaries[:-1]] = True
    segments = chunks.select(["doc_id", "piece", "start"]).take(order)
    segments = segments.append_column(
        "segment", pa.array(np.searchsorted(boundaries, starts))
    )
    return Shard(
        ids, boundaries.astype(np.int32), np.packbits(resets, axis=1), segments
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in order, to the fullest row it fits in, or to a new row if none fits."""
    open_rows = _FreeSpaceTree(capacity)
    assignments = []
    num_rows = 0
    for length in lengths.tolist():
        free_space, row = open_rows.take(length) or (capacity, num_rows)
        num_rows = max(num_rows, row + 1)
        open_rows.put(free_space - length, row)
        assignments.append(row)
    return np.array(assignments, np.int64)


class _FreeSpaceTree:
    """A segment tree indexing rows by free space; each node stores the maximum in its subtree.

    Lookups take O(log capacity) time regardless of the number of open rows (Ding et al.,
    "Fewer Truncations Improve Language Modeling", 2024).
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, free_space: int, row: int) -> None:
        self._rows[free_space].append(row)
        self._update(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit row for ``length`` as ``(free_space, row)``, or None if none fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._update(free_space)
        return free_space, row

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        max_free = free_space if self._rows[free_space] else 0
        while node and self._most[node] != max_free:
            self._most[node] = max_free
            node, max_free = node // 2, max(max_free, self._most[node ^ 1])


def _save_shard(shard: Shard, shard_dir: str) -> None:
    file_system, root = fs.FileSystem.from_uri(shard_dir)
    file_system.create_dir(root)

    def write_file(name: str, write_fn: Callable[[pa.NativeFile], None]) -> None:
        # Attempts of the same task may run concurrently, so write to a unique temp file first.
        temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            write_fn(stream)
        file_system.move(temp_path, f"{root}/{name}")

    for name, array in zip(Shard._fields, shard[:-1]):
        write_file(f"{name}.npy", lambda stream, array=array: np.save(stream, array))
    write_file(
        "segments.parquet", lambda stream: pq.write_table(shard.segments, stream)
    )
