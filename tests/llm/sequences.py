"""Helpers for validating packed sequences."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

from tests.llm.corpora import collect_rows
from tillhouse.llm.tokenizing import get_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    """Yield (id, piece index, start, length, token bytes) for each piece of the given (id, text) rows."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(packed_df, capacity):
    """Assert that sequences are numbered from 0, have no gaps and fit within ``capacity``, then return their count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length").elements()
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*slots) for slots in sequences.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert list(sequences) == list(range(len(sequences)))
    return len(sequences)
