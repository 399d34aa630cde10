"""Find repeated substrings in a token stream using a suffix array."""

import numpy as np

from tillhouse.llm.batches import run_start_mask, valid_window_starts


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and ranks of all suffixes, sorted by their first ``depth`` tokens.

    Suffixes sharing that prefix have equal ranks; ``depth`` must be at least 2. Uses prefix
    doubling, where each pass sorts only the suffixes still tied (Larsson and Sadakane, 2007).
    """
    ranks = np.pad(tokens.astype(np.int64) + 1, (0, depth))
    base = max(int(ranks.max()), len(tokens)) + 1
    order = np.arange(len(tokens))
    tied = np.arange(len(tokens))
    prefix_len = 1
    while prefix_len < depth and len(tied):
        step = min(prefix_len, depth - prefix_len)
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks[suffixes + step]
        key_order = np.argsort(keys)
        is_run_start = run_start_mask(keys[key_order])
        order[tied] = suffixes = suffixes[key_order]
        ranks[suffixes] = 1 + np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len = prefix_len + step
    return order, ranks[order]


def find_shared_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, min_pages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one offset and the page count of each substring found on at least ``min_pages`` pages.

    ``page_ids`` gives each token's page. Only substrings of ``length`` tokens are reported. They
    cover any longer repeat, so the suffixes only need to be sorted to that depth.
    """
    order, ranks = build_suffix_array(tokens, length)
    within_page = np.zeros(len(tokens), bool)
    within_page[valid_window_starts(page_ids, length)] = True
    is_candidate = within_page[order] & (np.bincount(ranks)[ranks] >= min_pages)
    order = order[is_candidate]
    ranks = ranks[is_candidate]
    rank_page_keys = np.sort(ranks << 32 | page_ids[order])
    counts = np.add.reduceat(
        run_start_mask(rank_page_keys).astype(int),
        np.flatnonzero(run_start_mask(ranks)),
    )
    return (
        order[run_start_mask(ranks)][counts >= min_pages],
        counts[counts >= min_pages],
    )
