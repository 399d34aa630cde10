"""Proportionate-fair scheduling (Baruah et al., 1996), exact for any weights and schedule length.

Block j (zero-based) of a stream with share w is released at slot floor(j / w) and due before slot
ceil((j + 1) / w). Each slot goes to the released block with the earliest deadline. No deadline is
missed, so after t slots each stream has received more than w * t - 1 and fewer than w * t + 1.

The slots are split into chunks that are scheduled in parallel. The only state a chunk needs from
earlier chunks is the queue of pending blocks, which holds at most one block per stream.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLOTS_PER_CHUNK = 2**17
# Chunk size is increased as needed to keep the total blocks carried over within this limit.
MAX_CARRYOVER_BLOCKS = 2**19

_COLUMNS = ("stream", "block", "release", "deadline", "slot")
_ROW_BATCH_SIZE = 2**14
_MAX_DEADLINE = 2**63 - 1

# A pending block is a (deadline, stream, block index) tuple; the smallest is scheduled first.
Block = tuple[int, int, int]
_HIGHEST_PRIORITY: Block = (-1, 0, 0)
_LOWEST_PRIORITY: Block = (_MAX_DEADLINE, _MAX_DEADLINE, 0)


def build_fair_schedule(
    spark: SparkSession,
    shares: Sequence[int],
    num_slots: int,
    slots_per_chunk: int = SLOTS_PER_CHUNK,
) -> DataFrame:
    """Return ``stream``, ``block``, ``release`` and ``deadline`` per ``slot`` below ``num_slots``.

    A stream is an index into ``shares``, which are integers of any size. Deadline ties go to the
    lowest stream index, and a stream with a share of 0 is never scheduled. ``slots_per_chunk`` does
    not affect the result.
    """
    chunk_size = max(
        slots_per_chunk, -(-num_slots * len(shares) // MAX_CARRYOVER_BLOCKS)
    )
    chunks = [
        range(start, min(start + chunk_size, num_slots))
        for start in range(0, num_slots, chunk_size)
    ]
    queues = spark.sparkContext.broadcast(
        _compute_initial_queues(spark, shares, chunks)
    )
    period = sum(shares)

    def schedule_chunks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_id in _iter_task_ids(record_batches):
            chunk = chunks[chunk_id]
            scheduled = earliest_deadline_first(
                shares, chunk, sorted(queues.value[chunk_id])
            )
            rows = (
                (stream, block, block * period // shares[stream], deadline, slot)
                for slot, (deadline, stream, block) in zip(chunk, scheduled)
            )
            while batch_rows := list(islice(rows, _ROW_BATCH_SIZE)):
                yield pa.record_batch(dict(zip(_COLUMNS, map(list, zip(*batch_rows)))))

    schema = ", ".join(f"{name} long" for name in _COLUMNS)
    return _create_task_range(spark, len(chunks)).mapInArrow(schedule_chunks, schema)


def earliest_deadline_first(
    shares: Sequence[int], chunk: range, queue: list[Block]
) -> Iterator[Block]:
    """Yield the block for each slot, updating ``queue``, the heap of pending blocks, in place."""
    period = sum(shares)
    next_releases = sorted(
        (block * period // shares[stream], stream, block)
        for stream, block in enumerate(_count_released_blocks(shares, chunk.start))
        if shares[stream]
    )
    for slot in chunk:
        while next_releases[0][0] == slot:
            _, stream, block = next_releases[0]
            deadline = min(-(-(block + 1) * period // shares[stream]), _MAX_DEADLINE)
            heapq.heappush(queue, (deadline, stream, block))
            heapq.heapreplace(
                next_releases,
                ((block + 1) * period // shares[stream], stream, block + 1),
            )
        yield heapq.heappop(queue)


def _compute_initial_queues(
    spark: SparkSession, shares: Sequence[int], chunks: list[range]
) -> list[list[Block]]:
    """Compute the queue of pending blocks at the start of each chunk.

    The queue size follows from the shares alone, so each chunk is simulated with that many
    placeholders, first at the lowest priority and then at the highest. Its own blocks that remain
    pending in both runs always carry over. The rest of its final queue is filled with the
    lowest-priority blocks from the actual initial queue and those pending only in the second run.
    """

    def compute_final_queue(chunk: range, placeholder: Block) -> list[Block]:
        queue = [placeholder] * _count_pending_blocks(shares, chunk.start)
        for _ in earliest_deadline_first(shares, chunk, queue):
            pass
        return [block for block in queue if block != placeholder]

    def simulate_chunks(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queue_type = pa.list_(pa.list_(pa.int64()))
        for chunk_id in _iter_task_ids(record_batches):
            definite = compute_final_queue(chunks[chunk_id], _LOWEST_PRIORITY)
            possible = set(
                compute_final_queue(chunks[chunk_id], _HIGHEST_PRIORITY)
            ).difference(definite)
            columns = [
                pa.array([chunk_id]),
                *(pa.array([list(x)], queue_type) for x in (definite, possible)),
            ]
            yield pa.record_batch(columns, names=["number", "sure", "unsure"])

    queues: list[list[Block]] = [[]]
    if len(chunks) > 1:
        schema = "number long, sure array<array<long>>, unsure array<array<long>>"
        carryovers = _create_task_range(spark, len(chunks) - 1).mapInArrow(
            simulate_chunks, schema
        )
        for chunk_id, definite, possible in sorted(carryovers.collect()):
            num_remaining = _count_pending_blocks(shares, chunks[chunk_id].stop) - len(
                definite
            )
            candidates = [*queues[-1], *map(tuple, possible)]
            queues.append(
                [*map(tuple, definite), *heapq.nlargest(num_remaining, candidates)]
            )
    return queues


def _count_released_blocks(shares: Sequence[int], slot: int) -> list[int]:
    period = sum(shares)
    return [-(-slot * share // period) if share else 0 for share in shares]


def _count_pending_blocks(shares: Sequence[int], slot: int) -> int:
    return sum(_count_released_blocks(shares, slot)) - slot


def _create_task_range(spark: SparkSession, num_tasks: int) -> DataFrame:
    return spark.range(num_tasks, numPartitions=max(num_tasks, 1))


def _iter_task_ids(record_batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (task_id for batch in record_batches for task_id in batch["id"].to_pylist())
