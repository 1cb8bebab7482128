import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import sliding_windows, split_words
from tillhouse.llm import blocks
from tillhouse.llm.minimisers import SeedOrder, minimiser_runs


def test_blocks_respect_size_limit_unless_single_text_exceeds_it():
    batch = pa.record_batch({"text": ["ab", "", "cd", "longer than a block", "e"]})
    assert [
        block["text"].to_pylist() for block in blocks.split_text_batches([batch], 4)
    ] == [
        ["ab", "", "cd"],
        ["longer than a block"],
        ["e"],
    ]


@settings(deadline=None)
@given(st.lists(st.text("aé \t\n\x0b\x0c\r\x1c\x85\xa0"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    rows, words = blocks.split_words(pa.array(["sliced off", *texts])[1:])
    expected = [
        (row, word) for row, text in enumerate(texts) for word in split_words(text)
    ]
    assert list(zip(rows, words.to_pylist())) == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=300), st.integers(1, 150))
def test_window_ranks_match_lexicographic_order(symbols, size):
    windows = sliding_windows(tuple(symbols), size)
    ranks = {window: rank for rank, window in enumerate(sorted(set(windows)))}
    assert blocks.window_ranks(np.array(symbols, np.int64), size).tolist() == [
        ranks[window] for window in windows
    ]


def _minimisers_by_window(symbols, offsets, size, order):
    """Return (window start, minimiser, minimiser offset within the window) for each window."""
    run_batches = minimiser_runs(
        symbols, np.array(offsets), size, [2, 6, size], order, one_anchor=True
    )
    return [
        (start, minimiser, anchor - start)
        for _, runs, ends in run_batches
        for run_start, anchor, minimiser, run_end in zip(*runs, ends)
        for start in range(run_start, run_end - size + 1)
    ]


def test_equal_windows_select_same_seed_across_texts_tiles_and_skewed_buckets():
    symbols = np.random.default_rng(0).integers(0, 2, 70_000, np.uint8)
    offsets = [0, 5, 5, 40_000, 70_000]
    size = 12
    coarse_minimisers = np.unique(
        np.array(
            [
                row[1]
                for row in _minimisers_by_window(symbols, offsets, size, SeedOrder())
            ],
            np.uint64,
        )
    )
    rows = _minimisers_by_window(
        symbols,
        offsets,
        size,
        SeedOrder.avoiding(coarse_minimisers[:1])._replace(
            crowded=coarse_minimisers[:3]
        ),
    )
    assert [row[0] for row in rows] == [
        *range(5, 40_000 - 11),
        *range(40_000, 70_000 - 11),
    ]
    window_seeds = {
        (symbols[start : start + size].tobytes(), *seed) for start, *seed in rows
    }
    assert len(window_seeds) == len({window for window, *_ in window_seeds})
    assert len({row[1] for row in rows}) > 4 * len(coarse_minimisers)
