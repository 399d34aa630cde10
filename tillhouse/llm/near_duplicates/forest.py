"""An LSH forest (Bawa, Condie and Ganesan, 2005), represented as sorted labels.

Each tree labels a document with a different rotation of its MinHash signature. Sorting the labels
flattens the tree: documents with a common prefix form a contiguous region, and each document is
adjacent to those with the longest common prefix. Dense regions are split on longer prefixes until
each leaf holds only a few documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    struct,
    substring,
)

from tillhouse.llm import batches
from tillhouse.llm.near_duplicates.shingles import SimilarityConfig
from tillhouse.operators.joins import lookup

LEAF_SIZE = 6
EXTRA_DEPTH = 8
_TREE_BYTES = 2
_LEAVES_SCHEMA = (
    "doc_id long, region binary, depth int, mates array<long>, incomplete boolean"
)


def build_lsh_forest(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per tree and document that may share its region with other documents.

    Each row holds the document's ``region`` at root depth, its leaf ``depth``, and ``mates``, the
    ids that follow it in that leaf. A region is ``incomplete`` if its leaves may not cover all its
    pairs. Labels are range-partitioned, so a very large region spans as many tasks as it needs.
    """
    root_depth = similarity.root_depth
    max_depth = similarity.root_depth + EXTRA_DEPTH
    signature_repeats = -(-max_depth // (root_depth * similarity.trees)) + 1

    def build_label(tree_id: int) -> Column:
        path = substring("ring", tree_id * root_depth + 1, max_depth)
        return concat(lit(tree_id.to_bytes(_TREE_BYTES)), path)

    def assign_leaves(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_leaves(batch, root_depth) for batch in record_batches if len(batch))

    return (
        sketches.select(
            "doc_id", concat(*["signature"] * signature_repeats).alias("ring")
        )
        .select(
            "doc_id",
            explode(array(*map(build_label, range(similarity.trees)))).alias("label"),
        )
        .orderBy("label", "doc_id")
        .mapInArrow(assign_leaves, _LEAVES_SCHEMA)
    )


def generate_candidate_pairs(
    forest: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate a bounded number of ``(doc_id, other)`` candidate pairs per document.

    A leaf at root depth is small and yields all its pairs. A document in a dense region is paired
    with its neighbour in its deepest leaf, and with the region's centre: the member with the
    greatest total depth across trees, which is usually the text the others were derived from.
    """
    in_dense_region = col("depth") > similarity.root_depth
    leaf_pairs = forest.filter(~in_dense_region).select(
        "doc_id", explode("mates").alias("mate")
    )
    leaves = collect_list(struct("depth", get("mates", 0).alias("mate"), "region"))
    members = (
        forest.filter(in_dense_region)
        .groupBy("doc_id")
        .agg(F.sum("depth").alias("depth"), leaves.alias("leaves"))
        .selectExpr(
            "doc_id",
            "depth",
            "array_max(filter(leaves, leaf -> leaf.mate IS NOT NULL)).mate AS mate",
            "explode(leaves.region) AS region",
        )
    )
    centres = members.groupBy("region").agg(
        expr("max(struct(depth, doc_id)) AS centre")
    )
    return (
        lookup(members, centres, ["region"])
        .groupBy("doc_id")
        .agg(explode(expr("array(max(centre).doc_id, max(mate))")).alias("other"))
        .union(leaf_pairs.selectExpr("greatest(doc_id, mate)", "least(doc_id, mate)"))
        .filter("doc_id != other")
        .distinct()
    )


def _leaves(batch: pa.RecordBatch, root_depth: int) -> pa.RecordBatch:
    ids = batch["doc_id"].to_numpy()
    labels = batches.get_utf8_buffers(batch["label"])[0].reshape(len(ids), -1)
    prefix_mask = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1)
    adjacent_lcp = np.pad(prefix_mask.sum(axis=1) - _TREE_BYTES, (0, LEAF_SIZE))
    # window_lcp[i, j] is the length of the longest common prefix (LCP) of rows i and i + 1 + j.
    window_lcp = np.minimum.accumulate(
        sliding_window_view(adjacent_lcp, LEAF_SIZE), axis=1
    )
    overflow_depth = sliding_window_view(
        np.pad(window_lcp[:, -1], (LEAF_SIZE, 0)), LEAF_SIZE + 1
    ).max(axis=1)
    depth = (overflow_depth + 1).clip(root_depth, root_depth + EXTRA_DEPTH)

    in_leaf = window_lcp[:, :-1] >= depth[:, None]
    rows, offsets = np.nonzero(in_leaf)
    neighbours = pa.ListArray.from_arrays(
        batches.counts_to_offsets(in_leaf.sum(axis=1)), ids[rows + 1 + offsets]
    )
    region_ids = batches.counts_to_offsets(adjacent_lcp[: len(ids) - 1] < root_depth)
    # The first and last regions may continue in another batch.
    incomplete = (
        (depth > root_depth) | (region_ids == 0) | (region_ids == region_ids[-1])
    )
    root_prefixes = labels[:, : _TREE_BYTES + root_depth]
    return pa.record_batch(
        {
            "doc_id": ids,
            "region": batches.to_binary_array(
                root_prefixes, np.arange(len(ids) + 1) * root_prefixes.shape[1]
            ),
            "depth": depth.astype(np.int32),
            "mates": neighbours,
            "incomplete": incomplete,
        }
    ).filter(incomplete | (np.bincount(region_ids)[region_ids] > 1))
