"""Find candidate passages shared across a host's slices, using one or two bytes per passage.

Slices compare fingerprints, which are passage hashes reduced modulo a small range. Equal passages
have equal fingerprints, so there are no false negatives; counting removes the few false positives.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tillhouse.llm.batches import run_start_mask

# A host has as many fingerprint partitions as slices, each covering a range of this size.
FINGERPRINT_PARTITION_RANGE = 2**24

FINGERPRINT_SCHEMA = pa.schema(
    {
        "host": "string",
        "slice": "int64",
        "slices": "int64",
        "part": "int64",
        "prints": "binary",
    }
)


def build_fingerprint_table(
    host: str, slice_id: int, num_slices: int, hashes: np.ndarray
) -> pa.Table:
    """Return the distinct fingerprints of a slice's passage ``hashes``, one row per partition."""
    fingerprints = np.sort(hashes % (num_slices * FINGERPRINT_PARTITION_RANGE))
    partitions, offsets = np.divmod(
        fingerprints[run_start_mask(fingerprints)], FINGERPRINT_PARTITION_RANGE
    )
    key = {"host": host, "slice": slice_id, "slices": num_slices}
    rows = [
        {**key, "part": partitions[start], "prints": _delta_encode(offsets[start:end])}
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(partitions)), len(partitions)]
        )
    ]
    return pa.Table.from_pylist(rows, FINGERPRINT_SCHEMA)


def shared(part: pa.Table) -> pa.Table:
    """Filter each row of a partition to the fingerprints that occur in more than one slice."""
    slice_offsets = [_delta_decode(encoded) for encoded in part["prints"].to_pylist()]
    seen, repeated = np.zeros((2, FINGERPRINT_PARTITION_RANGE), bool)
    for offsets in slice_offsets:
        repeated[offsets[seen[offsets]]] = True
        seen[offsets] = True
    fingerprints = pa.array(
        [_delta_encode(offsets[repeated[offsets]]) for offsets in slice_offsets],
        pa.binary(),
    )
    return part.drop_columns("prints").append_column("prints", fingerprints)


def candidate_mask(
    hashes: np.ndarray, num_slices: int, matches: pa.Table
) -> np.ndarray:
    """Flag a slice's passage ``hashes`` whose fingerprint is in its ``matches`` from ``shared``."""
    partitions = (
        row["part"] * FINGERPRINT_PARTITION_RANGE + _delta_decode(row["prints"])
        for row in matches.to_pylist()
    )
    fingerprints = pa.array(np.concatenate([np.zeros(0, np.int64), *partitions]))
    mask = pc.is_in(
        pa.array(hashes % (num_slices * FINGERPRINT_PARTITION_RANGE)), fingerprints
    )
    return mask.to_numpy(zero_copy_only=False)


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    """Delta-encode and compress values. The small deltas compress well as separate byte planes."""
    deltas = np.diff(sorted_values, prepend=0).astype("<u4")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())


def _delta_decode(encoded: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(encoded), np.uint8).reshape(4, -1)
    return np.cumsum(np.frombuffer(byte_planes.T.tobytes(), "<u4"), dtype=np.int64)
