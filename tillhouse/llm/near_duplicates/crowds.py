"""Runs an exact similarity join on dense LSH regions to recover edges missed by leaf splitting.

Only edges between groups that are not yet connected matter. A prefix filter (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008) prunes documents that are in a dense region
only because of a shared passage, or that are too dissimilar to its other members. The remaining
candidates are compared in bounded-size tiles, which emit a spanning forest instead of all pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, inline, row_number

from tillhouse.llm.batches import counts_to_parent_indices
from tillhouse.llm.frames import materialize
from tillhouse.llm.near_duplicates.components import components, to_star_edges
from tillhouse.llm.near_duplicates.shingles import SimilarityConfig
from tillhouse.operators.joins import broadcast_if_small, lookup, semi_join

SHINGLES_PER_BLOCK = 2**18
# Fixed weight added to each document's shingle count to bound the number of documents per block.
_DOCUMENT_WEIGHT = 512
_COLUMN_BATCH_SIZE = 2048


def find_remaining_edges(
    forest: DataFrame,
    groups: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``(group, other)`` edges connecting all ``groups`` that match in an incomplete region."""
    members = (
        forest.filter("incomplete")
        .join(groups, "doc_id", "left")
        .select("region", "doc_id", coalesce("group", "doc_id").alias("group"))
    )
    mixed_regions = (
        members.groupBy("region")
        .agg(expr("min(group) < max(group) AS mixed"))
        .filter("mixed")
    )
    unresolved = materialize(
        semi_join(members, mixed_regions, ["region"]).drop("region").distinct()
    )
    num_unresolved = unresolved.count()
    candidates = _find_candidates(
        shingle_sets.join(broadcast_if_small(unresolved, num_unresolved), "doc_id"),
        similarity,
    )
    return (
        _assign_tiles(candidates, shingles_per_block)
        .join(shingle_sets, "doc_id")
        .select("cluster", "group", "shingles", inline("tiles"))
        .groupBy("cluster", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(tile, similarity), "group long, other long"
        )
    )


def _find_candidates(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents that may match another group, with a ``cluster`` containing those matches.

    With shingles ordered by frequency, the overlap of two sets is at most the number of shingles
    remaining in either set from the rarest shared one onward. Matching sets must therefore share a
    shingle at which both have enough remaining to reach the threshold.
    """
    shingles = shingle_sets.select(
        "doc_id",
        "group",
        F.size("shingles").cast("long").alias("size"),
        F.hash("shingles").alias("variant"),
        "shingles",
    ).select("doc_id", "group", "size", "variant", explode("shingles").alias("shingle"))
    shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("count"), "shingle"
    )
    remaining, size = col("left"), col("size")
    prefixes = materialize(
        lookup(shingles, shared_shingles, ["shingle"])
        .withColumn("left", row_number().over(frequency_window).cast("long"))
        .filter(similarity.links(remaining, size, remaining))
    )
    buckets = prefixes.groupBy("shingle").agg(
        F.min("doc_id").alias("first"),
        F.min("size").alias("smallest"),
        expr("min(group) < max(group) AS mixed"),
    )
    prefix_matches = materialize(
        lookup(prefixes, buckets.filter("mixed"), ["shingle"])
        .filter(similarity.links(remaining, size, col("smallest")))
        .select("doc_id", "group", "size", "first")
        .distinct()
    )
    clusters = components(prefix_matches.select("doc_id", "first")).toDF(
        "doc_id", "cluster"
    )
    return (
        prefix_matches.groupBy("doc_id")
        .agg(
            F.min("group").alias("group"),
            (F.max("size") + _DOCUMENT_WEIGHT).alias("weight"),
        )
        .join(clusters, "doc_id", "left")
        .withColumn("cluster", coalesce("cluster", "doc_id"))
    )


def _assign_tiles(candidates: DataFrame, shingles_per_block: int) -> DataFrame:
    """Assign ``tiles`` to each candidate so that every cross-group pair in a cluster is compared.

    The largest group in a cluster gets dedicated blocks, which are never compared with each other.
    The cost of a very large group with a few outliers is therefore linear in its size.
    """
    group_weights = candidates.groupBy("cluster", "group").agg(
        F.sum("weight").alias("weight")
    )
    clusters = group_weights.groupBy("cluster").agg(
        expr("max(struct(weight, group)).group AS largest"),
        expr(f"ceil(max(weight) / {shingles_per_block}) AS main_blocks"),
        expr(
            f"ceil((sum(weight) - max(weight)) / {shingles_per_block}) AS stray_blocks"
        ),
    )
    block_expr = (
        "IF(group = largest, stray_blocks + pmod(xxhash64(doc_id), main_blocks),"
        " pmod(xxhash64(doc_id), stray_blocks))"
    )
    tiles_expr = (
        "transform(sequence(0, stray_blocks + IF(group = largest, 0, main_blocks) - 1),"
        " other -> struct(least(block, other) AS low, greatest(block, other) AS high))"
    )
    return (
        lookup(candidates, clusters.filter("stray_blocks > 0"), ["cluster"])
        .withColumn("block", expr(block_expr))
        .select("doc_id", "cluster", "group", expr(tiles_expr).alias("tiles"))
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    shingle_sets = tile["shingles"].combine_chunks()
    groups = tile["group"].to_numpy()
    sizes = pc.list_value_length(shingle_sets).to_numpy().astype(np.int64)
    is_match = similarity.links(
        _count_shared_shingles(shingle_sets.flatten().to_numpy(), sizes),
        sizes[:, None],
        sizes,
    )
    pairs = groups[np.array(np.nonzero(np.triu(is_match, 1)))]
    return pa.table(list(to_star_edges(pairs)), names=["group", "other"])


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets by multiplying incidence matrices."""
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = counts[codes] > 1
    rows = counts_to_parent_indices(sizes)[is_shared]
    batch_ids, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[codes[is_shared]], _COLUMN_BATCH_SIZE
    )
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        incidence = np.zeros((len(sizes), _COLUMN_BATCH_SIZE), np.float32)
        incidence[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
