"""Select minimisers: short seeds determined only by window content, so identical windows get the same seed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from tillhouse.llm.blocks import run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**24 - 1)
_WINDOWS_PER_BATCH = 1 << 15


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser."""

    first: np.ndarray
    """Start offset of the run's first window."""
    anchor: np.ndarray
    """Start offset of the seed."""
    minimiser: np.ndarray
    """Hash of the seed."""

    def take(self, indices: np.ndarray) -> MinimiserRuns:
        return MinimiserRuns(*(column[indices] for column in self))

    def cut_at(self, starts: np.ndarray) -> MinimiserRuns:
        """Return runs beginning at ``starts``, each with the seed selected for the window at that offset."""
        return self.take(np.searchsorted(self.first, starts, "right") - 1)._replace(
            first=starts
        )


class SeedOrder(NamedTuple):
    """Corpus statistics that guide seed selection. They affect performance but not correctness."""

    is_common: np.ndarray = np.zeros(2, bool)
    """Flags for common short seeds, which are selected only as a last resort. Indexed by the high hash bits."""
    crowded: np.ndarray = np.empty(0, np.uint64)
    """Sorted hashes of hot seeds. Windows that select one fall back to a longer seed."""

    @classmethod
    def avoiding(cls, common_hashes: np.ndarray) -> SeedOrder:
        order = cls(np.zeros(8 << len(common_hashes).bit_length(), bool))
        order.is_common[order.slots(common_hashes)] = True
        return order

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 65 - len(self.is_common).bit_length()).view(np.int64)


def seed_hashes(symbols: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all seeds of the given length in bounded batches."""
    return (
        hash_seeds(length) for _, _, hash_seeds in _iter_window_batches(symbols, length)
    )


def minimiser_runs(
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    seed_lengths: Sequence[int],
    order: SeedOrder,
    one_anchor: bool,
) -> Iterator[tuple[np.ndarray, MinimiserRuns, np.ndarray]]:
    """Group the windows of the texts delimited by ``offsets`` into runs, in bounded batches.

    Each window selects the leftmost seed that ranks first in ``order``, trying ``seed_lengths``
    in turn. Consecutive windows share a run if their seeds are equal; ``one_anchor`` also requires the
    same seed position. Yields each run's text index, the runs, and the end offset of each run's last window.
    """
    boundaries = np.union1d(offsets, offsets - window_size + 1)
    for batch_start, batch_end, hash_seeds in _iter_window_batches(
        symbols, window_size
    ):
        runs = _select_minimisers(
            hash_seeds(seed_lengths[0]),
            window_size - seed_lengths[0] + 1,
            order,
            batch_start,
        )
        for length in seed_lengths[1:]:
            if (is_hot := _isin_sorted(order.crowded, runs.minimiser)).any():
                runs = _replace_runs(
                    runs,
                    is_hot,
                    _select_minimisers(
                        hash_seeds(length), window_size - length + 1, order, batch_start
                    ),
                )
        if not one_anchor:
            runs = runs.take(run_starts(runs.minimiser))

        runs = runs.cut_at(
            np.union1d(
                runs.first,
                boundaries[(boundaries > batch_start) & (boundaries < batch_end)],
            )
        )
        ends = np.append(runs.first[1:], batch_end) + window_size - 1
        text_indices = np.searchsorted(offsets, runs.first, "right") - 1
        in_bounds = np.flatnonzero(ends <= offsets[text_indices + 1])
        yield text_indices[in_bounds], runs.take(in_bounds), ends[in_bounds]


def _iter_window_batches(
    symbols: np.ndarray, window_size: int
) -> Iterator[tuple[int, int, Callable[[int], np.ndarray]]]:
    """Yield bounded ranges of window starts, each with a function that computes its rolling hashes for a seed length."""
    powers, inverses = (
        np.cumprod(
            np.full(
                min(len(symbols), _WINDOWS_PER_BATCH + window_size), base, np.uint64
            )
        )
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )
    # Multiply by the base squared so that even a seed's first symbol affects the high bits.
    powers *= np.uint64(pow(_HASH_BASE, 2, 2**64))

    def hash_seeds(prefix_sums: np.ndarray, length: int) -> np.ndarray:
        return (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
            : len(prefix_sums) - length
        ]

    for batch_start in range(0, len(symbols) - window_size + 1, _WINDOWS_PER_BATCH):
        batch = symbols[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
        ]
        prefix_sums = np.zeros(len(batch) + 1, np.uint64)
        np.cumsum(batch * powers[: len(batch)], out=prefix_sums[1:])
        yield batch_start, batch_start + len(batch) - window_size + 1, partial(
            hash_seeds, prefix_sums
        )


def _select_minimisers(
    hashes: np.ndarray, seeds_per_window: int, order: SeedOrder, batch_start: int
) -> MinimiserRuns:
    """Compute minimiser runs with a sliding-window minimum, offsetting positions by ``batch_start``."""
    min_ranks = hashes >> 1 & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_ranks[order.is_common[order.slots(hashes)]] |= np.uint64(2**63)
    width = 1
    while width < seeds_per_window:
        step = min(width, seeds_per_window - width)
        min_ranks = np.minimum(min_ranks[:-step], min_ranks[step:])
        width = width + step
    starts = run_starts(min_ranks)
    anchors = (min_ranks[starts] & _POSITION_MASK).astype(np.int64)
    return MinimiserRuns(batch_start + starts, batch_start + anchors, hashes[anchors])


def _replace_runs(
    runs: MinimiserRuns, replace_mask: np.ndarray, replacements: MinimiserRuns
) -> MinimiserRuns:
    """Replace the runs selected by ``replace_mask`` with the ``replacements`` covering the same windows."""
    in_replaced_run = replace_mask[
        np.searchsorted(runs.first, replacements.first, "right") - 1
    ]
    starts = np.union1d(runs.first, replacements.first[in_replaced_run])
    in_replaced_run = replace_mask[np.searchsorted(runs.first, starts, "right") - 1]
    return MinimiserRuns(
        *(
            np.where(in_replaced_run, new, old)
            for new, old in zip(replacements.cut_at(starts), runs.cut_at(starts))
        )
    )


def _isin_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, "right") > np.searchsorted(
        sorted_values, values
    )
