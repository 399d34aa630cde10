"""Jaccard similarity settings, shingle sets and MinHash sketches for comparing texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillhouse.llm import batches

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingle sets have at least ``percent`` Jaccard similarity.

    The LSH forest compares texts that share ``root_depth`` MinHash values in any tree. It uses
    enough trees to keep the false negative rate within ``miss_rate``, even at the threshold.
    """

    percent: int = 80
    width: int = 5
    root_depth: int = 6
    miss_rate: float = 1e-6

    @property
    def trees(self) -> int:
        tree_miss_rate = 1 - (self.percent / 100) ** self.root_depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    def links(self, overlap, size, other_size):
        """Return whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def compute_minhash_sketches(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's shingle count, set ``digest`` and ``signature`` (one byte per hash)."""
    num_hashes = similarity.trees * similarity.root_depth
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=num_hashes, dtype=np.uint32) | 1
    )

    @batches.releasing_memory
    def sketch_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(record_batches, "text"):
            shingle_sets = list(_iter_shingle_hashes(batch["text"], similarity.width))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes())
                        for hashes in shingle_sets
                    ],
                    "signature": [
                        _minhash_signature(hashes, multipliers)
                        for hashes in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def compute_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct ``shingles`` of each ``doc_id`` as 64-bit hashes."""

    @batches.releasing_memory
    def shingle_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.slices(record_batches, "text"):
            shingle_sets = [
                hashes.view(np.int64)
                for hashes in _iter_shingle_hashes(batch["text"], similarity.width)
            ]
            shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts.mapInArrow(shingle_batches, "doc_id long, shingles array<long>")


def _iter_shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = batches.split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = batches.window_hashes(word_hashes, width)
    for start, count in zip(
        batches.counts_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count < width:
            yield batches.window_hashes(
                word_hashes[start : start + count], max(count, 1)
            )
        else:
            doc_shingles = np.sort(shingle_hashes[start : start + count - width + 1])
            yield doc_shingles[batches.run_start_mask(doc_shingles)]


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Return the low byte of the minimum hash under each permutation of the 32-bit integers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE] * multipliers
        min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
    return min_hashes.astype(np.uint8).tobytes()
