"""Expected results and assertions shared by the tests for tokenization and both packers."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillhouse.llm.tokens import default_tokenizer_path


def expected_pieces(rows, max_length):
    """Return the expected token chunks as ``(doc_id, piece, start, length, ids)`` tuples."""
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -max_length))
        ):
            start = max(end - max_length, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return pieces


def count_gapless_sequences(placements, capacity):
    """Count the sequences in ``(sequence_id, offset, length)`` placements.

    Asserts that each sequence is filled contiguously from offset 0 and fits within ``capacity``.
    """
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offsets[sequence_id] and offset + length <= capacity
        next_offsets[sequence_id] += length
    return len(next_offsets)
