"""Extract the main text of web pages by removing boilerplate shared across a host's pages."""

import json
import math
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import batches
from tillhouse.llm.extraction import nominations
from tillhouse.llm.extraction.markup import Page, parse_page
from tillhouse.llm.extraction.suffixes import find_shared_substrings
from tillhouse.llm.frames import extract_host, materialize, sanitize_text
from tillhouse.operators.joins import join_dimension

REPEAT_WORDS = 8
SLICE_BYTES = 4 * 2**20
# A block is boilerplate if it appears on more than this many pages per copy of its page's content.
MIN_PAGES_PER_DUPLICATE = 2
# A block or a page's text counts as appearing on N pages if this fraction of it does.
COVERAGE_THRESHOLD = 0.8
# Repeated text longer than this that makes up most of an article is a duplicate, not a notice.
MAX_NOTICE_CHARS = 400
# A line quoted by half of all authors has under a 5% chance of being in all of this many articles.
MIN_NOTICE_PAGES = 5

# Hash of a sentinel passage present on every page, so its count is the host's page count.
_EVERY_PAGE = 0
_SLICE_KEYS = ("host", "slice", "slices")
_PARSED_SCHEMA = (
    "page_id long, url string, host string, slice long, slices long, page binary"
)
_DIGESTS_SCHEMA = pa.schema(
    {"host": "string", "slice": "int64", "slices": "int64", "digest": "int64"}
)
# One row per slice and hash partition, with passage hashes and page counts as packed arrays.
_COUNTS_SCHEMA = pa.schema(
    {
        "host": "string",
        "slice": "int64",
        "slices": "int64",
        "part": "int64",
        "passages": "binary",
        "pages": "binary",
    }
)


def extract_main_text(
    pages: DataFrame, ngram_size: int = REPEAT_WORDS, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and ``n_template_chars`` removed.

    A suffix array over the concatenated words of a host's pages finds passages of ``ngram_size`` or
    more words that repeat across distinct pages. A block is boilerplate if it appears on three
    otherwise different pages, regardless of host size, or on all of the host's pages. Unless the
    markup identifies the article, it spans the first through the last unique block. Because authors
    quote each other, a block inside the article is removed only if it appears on all or
    significantly more than half of the host's pages, and on at least five. Unique content marked up
    as an ad, comment or similar is also removed. The remaining blocks are joined with newlines.

    Large hosts are hash-partitioned into slices of about ``slice_bytes``, each with its own suffix
    array. Counts are summed across slices, so ``slice_bytes`` does not affect the result.

    HTML that is null or has no text yields an empty string, and pages without a host are extracted
    using markup alone. Identical pages within a host count once, and duplicated articles keep their
    text. Duplicate rows and null IDs are all returned, empty input produces empty output, and other
    columns are ignored.
    """
    html_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(extract_host("url"), lit("")).alias("host"),
        sanitize_text("html"),
    )
    host_bytes = F.sum(octet_length("html") + batches.ROW_OVERHEAD_BYTES)
    large_hosts_df = (
        html_df.groupBy("host")
        .agg(ceil(host_bytes / slice_bytes).alias("slices"))
        .where("slices > 1")
    )
    # All downstream stages reuse this shuffle, so each page is parsed only once.
    pages_by_slice = (
        join_dimension(html_df, materialize(large_hosts_df), "host")
        .fillna(1, "slices")
        .withColumn("slice", pmod(xxhash64("page_id", "url"), "slices"))
        .select("page_id", "url", *_SLICE_KEYS, "html")
        .mapInArrow(_parse_pages, _PARSED_SCHEMA)
        .repartition(*_SLICE_KEYS)
        .groupBy(*_SLICE_KEYS)
    )
    return pages_by_slice.cogroup(
        _count_host_passages(pages_by_slice, ngram_size).groupBy(*_SLICE_KEYS)
    ).applyInArrow(
        lambda table, counts: _remove_boilerplate(table, counts, ngram_size),
        "page_id long, url string, text string, n_template_chars long",
    )


def _count_host_passages(pages_by_slice: GroupedData, ngram_size: int) -> DataFrame:
    """Return repeated passages and host-wide page counts for each slice of a multi-slice host.

    A passage may appear on only one page per slice, so no threshold can be applied before summing.
    Slices first identify candidates that may also occur in another slice. These are then counted by
    full hash, using as many hash partitions as the host has slices.
    """
    shared_fingerprints_df = (
        pages_by_slice.applyInArrow(
            lambda table: _fingerprint_slice(table, ngram_size),
            from_arrow_schema(nominations.FINGERPRINT_SCHEMA),
        )
        .groupBy("host", "part")
        .applyInArrow(
            nominations.shared, from_arrow_schema(nominations.FINGERPRINT_SCHEMA)
        )
    )
    duplicate_pages_df = (
        pages_by_slice.applyInArrow(_page_digests, from_arrow_schema(_DIGESTS_SCHEMA))
        .withColumn("first", F.min("slice").over(Window.partitionBy("host", "digest")))
        .where("slice > first")
    )
    cross_slice_df = shared_fingerprints_df.unionByName(
        duplicate_pages_df, allowMissingColumns=True
    )
    schema = from_arrow_schema(_COUNTS_SCHEMA)
    return (
        pages_by_slice.cogroup(cross_slice_df.groupBy(*_SLICE_KEYS))
        .applyInArrow(
            lambda table, matches: _count_slice_passages(table, matches, ngram_size),
            schema,
        )
        .groupBy("host", "part")
        .applyInArrow(_sum_counts, schema)
    )


def _parse_pages(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the HTML with a serialized ``Page``, using zstd to beat shuffle compression."""
    compress = zstandard.ZstdCompressor().compress
    for batch in batches.slices(incoming, "html"):
        pages = (
            json.dumps(parse_page(x), ensure_ascii=False)
            for x in batch["html"].to_pylist()
        )
        serialized_pages = pa.array(
            [compress(page.encode()) for page in pages], pa.binary()
        )
        yield batch.drop_columns("html").append_column("page", serialized_pages)


def _deserialize_pages(
    serialized_pages: Iterable[bytes],
) -> tuple[list[Page], batches.TokenizedTexts, np.ndarray]:
    """Return the deserialized pages, their tokenized blocks and the page index of each word."""
    decompress = zstandard.ZstdDecompressor().decompress
    pages = [Page(*json.loads(decompress(payload))) for payload in serialized_pages]
    blocks = pa.array(
        [block for page in pages for block in page.blocks], pa.large_string()
    )
    words = batches.split_words(blocks)
    block_to_page = batches.counts_to_parent_indices(
        np.array([len(page.blocks) for page in pages], int)
    )
    return pages, words, np.repeat(block_to_page, words.counts)


def _page_digests(table: pa.Table) -> pa.Table:
    """Return a digest of each distinct page in a slice. Applies only to multi-slice hosts."""
    if not _is_multi_slice_host(table):
        return _DIGESTS_SCHEMA.empty_table()
    digests = _hash_pages(table["page"].unique())
    keys = [pa.repeat(table[name][0], len(digests)) for name in _SLICE_KEYS]
    return pa.table([*keys, digests], schema=_DIGESTS_SCHEMA)


def _hash_pages(serialized_pages: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, serialized_pages.to_pylist()), np.uint64
    ).view(np.int64)


def _is_multi_slice_host(table: pa.Table) -> bool:
    return table["host"][0].as_py() != "" and table["slices"][0].as_py() > 1


def _fingerprint_slice(table: pa.Table, ngram_size: int) -> pa.Table:
    if not _is_multi_slice_host(table):
        return nominations.FINGERPRINT_SCHEMA.empty_table()
    _, words, word_to_page = _deserialize_pages(table["page"].unique().to_pylist())
    starts = batches.valid_window_starts(word_to_page, ngram_size)
    hashes = np.append(_hash_passages(words, ngram_size)[starts], _EVERY_PAGE)
    return nominations.build_fingerprint_table(
        *(table[name][0].as_py() for name in _SLICE_KEYS), hashes
    )


def _count_slice_passages(
    table: pa.Table, cross_slice_matches: pa.Table, ngram_size: int
) -> pa.Table:
    """Return a slice's page counts for passages that may repeat within its host.

    Each row of ``cross_slice_matches`` holds either candidate fingerprints or the ``digest`` of a
    duplicate page that is counted in another slice.
    """
    if not _is_multi_slice_host(table):
        return _COUNTS_SCHEMA.empty_table()
    distinct_pages = table["page"].unique()
    num_slices = table["slices"][0].as_py()
    is_duplicate = np.isin(
        _hash_pages(distinct_pages),
        cross_slice_matches["digest"].drop_null().to_numpy(),
    )
    hashes, page_counts = _count_passages(
        distinct_pages.filter(~is_duplicate), ngram_size, 1
    )
    duplicate_hashes, _ = _count_passages(
        distinct_pages.filter(is_duplicate), ngram_size, 1
    )
    hashes = np.append(hashes, duplicate_hashes)
    page_counts = np.pad(page_counts, (0, len(duplicate_hashes)))
    shared_fingerprints = cross_slice_matches.filter(
        cross_slice_matches["prints"].is_valid()
    )
    is_candidate = (page_counts > 1) | nominations.candidate_mask(
        hashes, num_slices, shared_fingerprints
    )
    return _serialize_counts(
        table,
        "part",
        hashes[is_candidate] % num_slices,
        hashes[is_candidate],
        page_counts[is_candidate],
    )


def _sum_counts(counts: pa.Table) -> pa.Table:
    """Sum page counts across slices and return each slice's repeated passages with their totals."""
    hashes, page_counts = _deserialize_counts(counts)
    row_lengths = (
        np.diff(batches.get_utf8_buffers(counts["pages"].combine_chunks())[1])
        // page_counts.itemsize
    )
    slice_ids = np.repeat(counts["slice"].to_numpy(), row_lengths)
    _, codes = np.unique(hashes, return_inverse=True)
    totals = np.bincount(codes, page_counts)[codes]
    return _serialize_counts(
        counts, "slice", slice_ids[totals > 1], hashes[totals > 1], totals[totals > 1]
    )


def _serialize_counts(
    group: pa.Table,
    key_col: str,
    keys: np.ndarray,
    hashes: np.ndarray,
    page_counts: np.ndarray,
) -> pa.Table:
    """Pack counts into one row per distinct ``key_col`` key, copying other keys from ``group``."""
    order = np.argsort(keys, kind="stable")
    offsets = np.append(np.flatnonzero(batches.run_start_mask(keys[order])), len(keys))
    other_key_cols = {*_SLICE_KEYS, "part"} - {key_col}
    columns = {
        **{
            name: pa.repeat(group[name][0], len(offsets) - 1) for name in other_key_cols
        },
        key_col: keys[order[offsets[:-1]]],
        "passages": batches.to_binary_array(hashes[order], offsets),
        "pages": batches.to_binary_array(page_counts[order].astype(np.uint32), offsets),
    }
    return pa.table(columns, schema=_COUNTS_SCHEMA)


def _deserialize_counts(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hash_bytes, count_bytes = (
        b"".join(counts[name].to_pylist()) for name in ("passages", "pages")
    )
    return np.frombuffer(hash_bytes, np.int64), np.frombuffer(count_bytes, np.uint32)


def _count_passages(
    serialized_pages: pa.Array, ngram_size: int, min_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and page counts of passages that appear on at least ``min_pages`` pages."""
    pages, words, word_to_page = _deserialize_pages(serialized_pages.to_pylist())
    starts, page_counts = find_shared_substrings(
        words.codes, word_to_page, ngram_size, min_pages
    )
    hashes = _hash_passages(words, ngram_size)[starts]
    return np.append(hashes, _EVERY_PAGE), np.append(page_counts, len(pages))


def _hash_passages(words: batches.TokenizedTexts, ngram_size: int) -> np.ndarray:
    return batches.window_hashes(words.hashes(), ngram_size).view(np.int64)


def _lookup_page_counts(
    query_hashes: np.ndarray, hashes: np.ndarray, pages: np.ndarray
) -> np.ndarray:
    """Look up each query hash's page count in ``pages``, defaulting to 1 if not in ``hashes``."""
    indices = pc.index_in(pa.array(query_hashes), pa.array(hashes)).fill_null(
        len(pages)
    )
    return np.append(pages, 1)[indices.to_numpy()]


def _count_pages_per_block(
    words: batches.TokenizedTexts,
    starts: np.ndarray,
    pages: np.ndarray,
    ngram_size: int,
) -> np.ndarray:
    """Compute each block's page count from the counts (``pages``) of the passages at ``starts``."""
    word_page_counts = np.ones(len(words.codes), np.int64)
    starts = starts[pages > 1]
    pages = pages[pages > 1]
    for offset in range(ngram_size):
        word_page_counts[starts + offset] = np.maximum(
            word_page_counts[starts + offset], pages
        )
    sorted_counts = (
        np.sort(batches.counts_to_parent_indices(words.counts) << 32 | word_page_counts)
        % 2**32
    )
    return sorted_counts[
        np.cumsum(words.counts) - np.ceil(COVERAGE_THRESHOLD * words.counts).astype(int)
    ]


def _remove_boilerplate(
    table: pa.Table, host_counts: pa.Table, ngram_size: int
) -> pa.Table:
    if table["host"][0].as_py() and not _is_multi_slice_host(table):
        counts = _count_passages(table["page"].unique(), ngram_size, 2)
    else:
        counts = _deserialize_counts(host_counts)
    pages, words, word_to_page = _deserialize_pages(table["page"].to_pylist())
    starts = batches.valid_window_starts(word_to_page, ngram_size)
    passage_page_counts = _lookup_page_counts(
        _hash_passages(words, ngram_size)[starts], *counts
    )
    page_ends = batches.counts_to_offsets([len(page.blocks) for page in pages])[1:]
    block_page_counts = np.split(
        _count_pages_per_block(words, starts, passage_page_counts, ngram_size),
        page_ends,
    )
    (total_pages,) = _lookup_page_counts(np.array([_EVERY_PAGE]), *counts)
    # Three standard deviations above half the pages, capped at the page count for small hosts.
    sitewide_threshold = max(
        2, min(total_pages, total_pages / 2 + 1.5 * math.sqrt(total_pages))
    )

    texts, removed_char_counts = [], []
    for page, page_counts in zip(pages, block_page_counts):
        is_sitewide = page_counts >= sitewide_threshold
        is_boilerplate = is_sitewide | (
            page_counts
            > MIN_PAGES_PER_DUPLICATE
            * _count_page_duplicates(page, page_counts, is_sitewide)
        )
        is_notice = is_sitewide & (page_counts >= MIN_NOTICE_PAGES)
        content_indices = _remove_notices(
            page, _select_article_blocks(page, is_boilerplate), is_notice
        )
        texts.append("\n".join(page.blocks[index] for index in content_indices))
        is_boilerplate[content_indices] = False
        removed_char_counts.append(
            sum(len(page.blocks[index]) for index in np.flatnonzero(is_boilerplate))
        )
    return pa.table(
        {
            "page_id": table["page_id"],
            "url": table["url"],
            "text": pa.array(texts, pa.string()),
            "n_template_chars": pa.array(removed_char_counts, pa.int64()),
        }
    )


def _count_page_duplicates(
    page: Page, page_counts: np.ndarray, is_sitewide: np.ndarray
) -> int:
    """Count the pages, including this one, that share nearly all of its non-sitewide text."""
    block_stats = sorted(
        (page_counts[i], len(page.blocks[i]))
        for i in page.eligible
        if not is_sitewide[i]
    )
    cumulative_sizes = list(accumulate(size for _, size in block_stats))
    qualifying_counts = (
        count
        for (count, _), size in zip(block_stats, cumulative_sizes)
        if size > (1 - COVERAGE_THRESHOLD) * cumulative_sizes[-1]
    )
    return next(qualifying_counts, 1)


def _select_article_blocks(page: Page, is_boilerplate: np.ndarray) -> list[int]:
    """Return the indices of the article's blocks.

    Uses the article identified by the markup, if any. Otherwise selects the first through the last
    unique block in the innermost container that holds most of the unique text.
    """
    if page.marked or not page.eligible:
        return page.eligible
    unique_indices = [
        index for index in page.eligible if not is_boilerplate[index]
    ] or page.eligible
    lengths = {index: len(page.blocks[index]) for index in unique_indices}
    offsets = [
        0,
        *accumulate(lengths.get(index, 0) for index in range(len(page.blocks))),
    ]
    anchor = (
        page.headline if page.headline in lengths else max(lengths, key=lengths.get)
    )
    candidate_spans = [
        range(start, end)
        for start, end in page.containers
        if start <= anchor < end
        and end - start > 1
        and offsets[end] - offsets[start] > offsets[-1] / 2
    ]
    span = min(candidate_spans, key=len, default=range(len(page.blocks)))
    unique_in_span = [index for index in unique_indices if index in span]
    return [
        index
        for index in page.eligible
        if unique_in_span[0] <= index <= unique_in_span[-1]
    ]


def _remove_notices(
    page: Page, article_indices: list[int], is_notice: np.ndarray
) -> list[int]:
    content_indices = [index for index in article_indices if not is_notice[index]]
    content_chars = sum(len(page.blocks[index]) for index in content_indices)
    notice_chars = (
        sum(len(page.blocks[index]) for index in article_indices) - content_chars
    )
    return (
        content_indices
        if content_indices and notice_chars <= max(content_chars, MAX_NOTICE_CHARS)
        else article_indices
    )
