"""Tokenize documents and split them into chunks that fit a training sequence."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    counts_to_parent_indices,
    releasing_memory,
    slices,
    get_utf8_buffers,
)
from tillhouse.llm.frames import sanitize_text

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Each task clears its cache of encoded words once the cache exceeds this size.
_CACHE_BYTES = 48 * 2**20
_WORD_BATCH_SIZE = 4096
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Latin letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
# Byte-level BPE maps unprintable bytes, in order, to code points starting at U+0100.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_CODEPOINT = [
    256 + _UNPRINTABLE_BYTES.index(x) if x in _UNPRINTABLE_BYTES else x
    for x in range(256)
]


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def smallest_token_dtype(tokenizer_file: str) -> str:
    """Return the smallest little-endian unsigned dtype (16 or 32 bits) that fits all token ids."""
    return (
        "<u2"
        if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 2**16
        else "<u4"
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int = SEQUENCE_LENGTH,
    token_dtype: str = "<u4",
    eod_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eod_id``, and split into chunks of at most ``max_length``.

    Returns one row per chunk: ``doc_id``, the zero-based chunk index ``piece``, the chunk's
    ``start`` and ``length`` in tokens within the document, and ``ids`` as bytes of the NumPy dtype
    ``token_dtype``. Only a document's first chunk can be short, and concatenating its chunks in
    order restores all of its token ids.

    A null or empty text produces only ``eod_id``. Rows with null or duplicate ids are still
    encoded, and extra columns are ignored. The tokenizer file is only needed on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    @releasing_memory
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(tokenizer_broadcast.value)
        for batch in slices(batches, "text", 2**21):
            ids, offsets = encoder.encode(batch["text"])
            ids_with_eod = np.insert(ids.astype(token_dtype), offsets[1:], eod_id)
            yield _split_into_chunks(
                batch["doc_id"], ids_with_eod, np.diff(offsets) + 1, max_length
            )

    return docs.select(col("doc_id").cast("long"), sanitize_text("text")).mapInArrow(
        encode_batches, PIECES_SCHEMA
    )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-token_counts // max_length)
    doc_indices = counts_to_parent_indices(chunk_counts)
    chunk_indices = (
        np.arange(len(doc_indices)) - counts_to_offsets(chunk_counts)[doc_indices]
    )
    ends = (
        token_counts[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
    )
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, counts_to_offsets(lengths)),
        }
    )


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per distinct word without changing the output.

    Byte-level BPE tokens never span a word and the whitespace or punctuation that follows it, so
    text can be split at those boundaries and each part encoded independently. Other tokenizer types
    fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_on_whitespace(self._tokenizer)
        self._merge = self._tokenizer.model.tokenize
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return ids.flatten().to_numpy(), token_offsets.astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, _WORD_BATCH_SIZE)
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._ask, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        return pa.array(map(self._encode_word, texts), self._ids.type)

    def _encode_word(self, word: str) -> list[int]:
        if self._by_word and _PLAIN_WORD_PATTERN.fullmatch(word):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            return [token.id for token in self._merge(byte_level_word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets guaranteed to be byte-level token boundaries."""
    prev_byte, next_byte = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_BYTES)]
    ] = False

    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_boundary[:-2] & (prev_byte == ord("\n")) & is_letter[1:]
    is_boundary[1:-1] |= (
        is_letter[:-1]
        & (next_byte >= ord("!"))
        & (next_byte <= ord("."))
        & (next_byte != ord("'"))
    )
    return is_boundary
