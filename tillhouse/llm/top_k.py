"""Exact top-k inner product search using no-random-access (NRA) aggregation of sorted lists.

Based on Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2003.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tillhouse.operators.ordering import top_n_per_group

BLOCK_ROWS = 4096
_QUERY_BATCH_SIZE = 64
# Scan depths at which the score bounds are checked, as fractions of the list length.
_SCAN_DEPTHS = (0.125, 0.5, 0.8, 0.92, 0.97, 1.0)
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to the integer ``floor(scale * x)``, or null if x is not finite."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return when(F.abs(as_double) < float("inf"), floor(as_double * scale))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, excluding self-matches.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Returns ``query_id``, a
    one-based ``rank``, ``vec_id`` and ``score``. Each pair of query and candidate blocks is scored
    in a task of bounded size, and only its local top ``k`` per query are shuffled downstream.

    Ties are broken by ascending id. Rows with a null id, vector or component are dropped. Shorter
    vectors are zero-padded, and scores are clipped to the int64 range. Candidates with duplicate
    ids are ranked separately; queries with duplicate ids share one result list. If there are fewer
    than ``k`` candidates, all are returned. Extra columns are ignored.
    """
    queries, candidates = _drop_incomplete_vectors(queries), _drop_incomplete_vectors(
        candidates
    )
    query_blocks, candidate_blocks = (
        max(-(-df.count() // block_rows), 1) for df in (queries, candidates)
    )

    def assign_tiles(
        df: DataFrame, blocks: int, other_blocks: int, tile_sql: str
    ) -> DataFrame:
        return df.select(
            "*",
            pmod(xxhash64("vec_id"), lit(blocks)).alias("own"),
            explode(sequence(lit(0), lit(other_blocks - 1))).alias("other"),
        ).select("vec_id", "vector", expr(tile_sql).alias("tile"))

    query_tiles = assign_tiles(
        queries, query_blocks, candidate_blocks, f"other * {query_blocks}L + own"
    )
    candidate_tiles = assign_tiles(
        candidates, candidate_blocks, query_blocks, f"own * {query_blocks}L + other"
    )
    local_top_k = (
        query_tiles.groupBy("tile")
        .cogroup(candidate_tiles.groupBy("tile"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id long, vec_id long, score long",
        )
    )
    global_top_k = top_n_per_group(
        local_top_k, ["query_id"], [desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


class SortedLists:
    """Per-dimension lists of candidate components, scanned in order of descending magnitude.

    Scanned entries give a partial score. No unscanned entry is larger in magnitude than the next
    entry in its list, which gives upper and lower bounds on the remainder of the score.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        order = np.argsort(-np.abs(vectors.T), axis=1, kind="stable")
        entries = np.take_along_axis(vectors.T, order, axis=1)
        scanned = np.zeros_like(entries)
        is_unscanned = np.ones(entries.shape, bool)
        start = 0
        # All queries in a tile share one scan, so snapshot its state at each depth.
        self._readings = []
        for depth in sorted(
            {int(np.ceil(fraction * len(vectors))) for fraction in _SCAN_DEPTHS}
        ):
            np.put_along_axis(
                scanned, order[:, start:depth], entries[:, start:depth], axis=1
            )
            np.put_along_axis(is_unscanned, order[:, start:depth], False, axis=1)
            frontier = np.abs(entries[:, [min(depth, len(vectors) - 1)]])
            self._readings.append(
                (depth, scanned.copy(), np.where(is_unscanned, frontier, 0))
            )
            start = depth

    def best(
        self, queries: np.ndarray, is_eligible: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield top-k ``(depth, query_indices, rows, scores)`` for queries resolved at each depth.

        A query is resolved once no candidate outside its top k has an upper bound that reaches the
        k-th highest lower bound. Bounds are scaled to break ties in favor of the earlier row. Exact
        scores are then computed only for the top k.
        """
        num_candidates = len(self._vectors)
        k = min(k, num_candidates)
        tie_breaker = np.arange(num_candidates)[::-1].astype(queries.dtype)
        pending = np.arange(len(queries))
        for depth, scanned, unscanned_bounds in self._readings:
            scaled = queries[pending] * num_candidates
            partial_scores = np.where(
                is_eligible[pending], scaled @ scanned + tie_breaker, -np.inf
            )
            max_error = np.abs(scaled) @ unscanned_bounds
            threshold = np.partition(partial_scores - max_error, -k, axis=1)[:, [-k]]
            may_be_top_k = (partial_scores + max_error >= threshold) & is_eligible[
                pending
            ]
            is_resolved = may_be_top_k.sum(axis=1) <= k
            query_indices, rows = np.nonzero(may_be_top_k[is_resolved])
            query_indices = pending[is_resolved][query_indices]
            yield depth, query_indices, rows, (
                queries[query_indices] * self._vectors[rows]
            ).sum(axis=1)
            pending = pending[~is_resolved]
            if not len(pending):
                return


def _drop_incomplete_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return vectors.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        combined = pa.concat_tables(
            [queries, candidates.sort_by("vec_id")], promote_options="default"
        )
        query_ids, candidate_ids = np.split(
            combined["vec_id"].to_numpy(), [len(queries)]
        )
        query_vectors, candidate_vectors = np.split(
            _to_exact_matrix(combined["vector"].combine_chunks()), [len(queries)]
        )
        index = SortedLists(candidate_vectors)
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            for _, query_indices, rows, scores in index.best(
                query_vectors[batch], query_ids[batch, None] != candidate_ids, k
            ):
                clipped = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
                results.append(
                    np.array(
                        [query_ids[batch][query_indices], candidate_ids[rows], clipped]
                    )
                )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_exact_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as float64 rows, or as Python integers if score bounds could lose precision."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    float_matrix = matrix.astype(np.float64)
    fits_float64 = (np.abs(float_matrix).max() ** 2 + 1) * matrix.size < 2**52
    return float_matrix if fits_float64 else matrix.astype(object)
