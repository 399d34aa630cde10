"""Connected components, with edges contracted locally in each task first to reduce shuffles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.frames import materialize
from tillhouse.operators.graphs import connected_components

NODES_PER_TASK = 500_000


def components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two id columns. Each task contracts its partition into star graphs, buffering a
    bounded number of edges at a time. Joins then merge the stars across partitions.
    """
    max_nodes = NODES_PER_TASK

    def contract_partition(
        input_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros((2, 0), np.int64)
        for batch in input_batches:
            if buffer.shape[1] >= max_nodes:
                yield pa.record_batch(list(buffer), names=["node", "root"])
                buffer = buffer[:, :0]
            buffer = to_star_edges(
                np.hstack([buffer, [col.to_numpy() for col in batch.columns]])
            )
        yield pa.record_batch(list(buffer), names=["node", "root"])

    edges = edges.toDF("node", "root").filter("node != root")
    schema = "node long, root long"
    rebalanced = edges.hint("rebalance", "root")
    return connected_components(rebalanced.mapInArrow(contract_partition, schema))


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Rewrite ``edges`` (one per column) so each node points to the smallest in its component."""
    nodes, node_indices = np.unique(edges, return_inverse=True)
    (src, dst), parents = node_indices.reshape(edges.shape), np.arange(len(nodes))
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return np.array([nodes, nodes[parents]])[:, nodes != nodes[parents]]
