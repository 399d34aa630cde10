"""Bin-packs document pieces into sequences using repeated length patterns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.llm.frames import materialize
from tillhouse.llm.packing_plan import SequenceLayout, plan_packing
from tillhouse.llm.tokens import SEQUENCE_LENGTH
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordering import add_running_totals


def pack_by_patterns(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both zero-based and gapless.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced by
    ``tokenize_and_chunk``; any other length raises ``ValueError``. Only the length histogram is
    collected to the driver. The resulting plan has one slot per piece, and the n-th piece by length
    takes the n-th slot, so a very common length is spread across tasks without skew. Ranking
    shuffles only the keys, not the token ids.

    Ties on length are broken by id. Duplicate rows and null ids get their own slots. Empty input
    produces empty output. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    other columns are preserved.
    """
    row_id = monotonically_increasing_id().alias("number")
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"), row_id)
    )
    keys = rows.select("row.length", "row.doc_id", "row.piece", "number")
    histogram = _build_length_histogram(keys, capacity)
    placement_runs = _build_placement_runs(plan_packing(histogram))

    @arrow_udf("sequence_id long, offset long")
    def lookup_placement(rank: pa.Array) -> pa.Array:
        ranks = rank.to_numpy()
        first_rank, length, first_sequence_id, first_offset, copies = placement_runs[
            :, np.searchsorted(placement_runs[0], ranks, "right") - 1
        ]
        repeat_index, copy_index = np.divmod(ranks - first_rank, copies)
        fields = {
            "sequence_id": first_sequence_id + repeat_index,
            "offset": first_offset + copy_index * length,
        }
        return pa.record_batch(fields).to_struct_array()

    ranked = add_running_totals(keys, keys.columns, rank=lit(1))
    placements = ranked.select(
        "number", lookup_placement(col("rank") - 1).alias("place")
    )
    return rows.join(broadcast_if_small(placements, histogram.sum()), "number").select(
        "row.*", "place.*"
    )


def _build_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for value, count in pieces.groupBy(length).count().collect():
        histogram[value] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}."
        )
    return histogram


def _build_placement_runs(layouts: list[SequenceLayout]) -> np.ndarray:
    """Encode the plan as runs of slots sorted by piece length, with one column per run.

    The rows hold each run's first rank, piece length, first sequence id, first offset, and number
    of consecutive pieces per sequence.
    """
    runs, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, copies in layout.contents:
            runs.append((length, sequence_id, offset, copies, copies * layout.repeats))
            offset += length * copies
        sequence_id += layout.repeats
    *fields, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return np.array([np.cumsum(run_sizes) - run_sizes, *fields])
