"""Array helpers for processing Arrow batches of non-null text in Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Added to each row's text size so that slices of empty strings are also bounded.
ROW_OVERHEAD_BYTES = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class TokenizedTexts(NamedTuple):
    """Words from multiple texts, in order, dictionary-encoded as indices into ``vocabulary``."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        vocab = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        return vocab_hashes[self.codes]


def releasing_memory(step: BatchTransform) -> BatchTransform:
    """Wrap ``step`` to release unused memory to the OS when its task finishes.

    Spark reuses Python workers, whose allocators would otherwise retain the peak memory of every
    workload they have run until the session ends.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of text, plus one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            run_start_mask(counts_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text."""
    _, offsets_buffer, data = (array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per pair of adjacent ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values).ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(encoded.indices.to_numpy(), encoded.dictionary, counts)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine each sliding window of hashes into one hash, indexed by the window's start."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined += hashes[offset : offset + num_windows]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def dense_rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each pair of non-negative integers."""
    keys = first.astype(np.int64) * (int(second.max(initial=0)) + 1) + second
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1
    return ranks


def window_coverage_mask(
    starts: np.ndarray, window_size: int, length: int
) -> np.ndarray:
    """Return a mask of ``length`` positions, true inside any window beginning at ``starts``."""
    mask = np.zeros(length, bool)
    for offset in range(window_size):
        mask[starts + offset] = True
    return mask


def valid_window_starts(parent_indices: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start indices of windows whose items all belong to the same parent."""
    num_windows = max(len(parent_indices) - window_size + 1, 0)
    return np.flatnonzero(
        parent_indices[:num_windows] == parent_indices[window_size - 1 :]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the index of the run that each item belongs to."""
    return np.repeat(np.arange(len(counts)), counts)
