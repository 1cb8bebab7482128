"""Sort suffixes with merge sort, comparing them by polynomial prefix hashes.

A binary search over prefix hashes finds the longest common prefix (LCP) of two suffixes, so each
comparison takes logarithmic time. A hash collision can only overestimate the LCP. The final order
is therefore verified against the raw bytes, and the sort is retried with another base if it is wrong.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.blocks import run_starts

_PRIME = 2**31 - 1
_MAX_ATTEMPTS = 32
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class SuffixArray:
    """Rank and LCP arrays for suffixes sorted within their groups."""

    ranks: np.ndarray
    """Position of each suffix in sorted order."""
    shared: np.ndarray
    """LCP length in bytes with the previous suffix, indexed by rank; -1 at the start of a group."""

    def longest_matches(self) -> np.ndarray:
        """Return each suffix's maximum LCP length with any other suffix in its group."""
        return np.maximum(self.shared, np.append(self.shared[1:], -1))[self.ranks]

    def classes(self, suffix_indices: np.ndarray, length: int) -> np.ndarray:
        """Return equivalence class ids, equal for suffixes in one group that share their first ``length`` bytes."""
        return np.cumsum(self.shared < length)[self.ranks[suffix_indices]]


def sort_suffixes(
    suffixes: Sequence[bytes], groups: np.ndarray, modulus: int = _PRIME
) -> SuffixArray:
    """Sort ``suffixes`` within each run of equal values in ``groups``."""
    lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))
    width = int(lengths.max()) + 1
    padded = np.frombuffer(
        b"".join(suffix.ljust(width) for suffix in suffixes), np.uint8
    ).reshape(-1, width)
    # Use -1 as an end-of-suffix sentinel that sorts before every byte.
    symbols = np.where(np.arange(width) < lengths[:, None], padded, np.int16(-1))
    group_offsets = run_starts(groups)

    for base in np.random.default_rng(0).integers(2, modulus, _MAX_ATTEMPTS).tolist():
        hashed = _HashedSuffixes(
            symbols, lengths, _prefix_hashes(padded, base, modulus)
        )
        order = _merge_sort(hashed, group_offsets)
        successors = np.setdiff1d(
            np.arange(len(order)), group_offsets, assume_unique=True
        )
        lcp = np.full(len(order), -1)
        lcp[successors] = hashed.common_extensions(
            order[successors - 1], order[successors]
        )
        if hashed.confirms(order[successors - 1], order[successors], lcp[successors]):
            return SuffixArray(np.argsort(order), lcp)
    raise RuntimeError(f"Prefix hashes collided with each of {_MAX_ATTEMPTS} bases")


@dataclass(frozen=True)
class _HashedSuffixes:
    symbols: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limit = np.minimum(self.lengths[left], self.lengths[right])
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self.hashes[left, candidate_lcp] == self.hashes[right, candidate_lcp],
                candidate_lcp,
                lcp,
            )
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs, returning a negative value if the left sorts first and zero if they are equal."""
        lcp = self.common_extensions(left, right)
        return self.symbols[left, lcp] - self.symbols[right, lcp]

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has exactly the given LCP length."""
        is_mismatch_or_end = (self.symbols[left] != self.symbols[right]) | (
            self.symbols[left] < 0
        )
        is_sorted = self.symbols[left, lcp] <= self.symbols[right, lcp]
        return bool(((is_mismatch_or_end.argmax(axis=1) == lcp) & is_sorted).all())


def _prefix_hashes(rows: np.ndarray, base: int, modulus: int) -> np.ndarray:
    """Return an array whose ``[row, length]`` entry is the polynomial hash of that row's first ``length`` bytes."""
    powers = np.array(
        [pow(base, exponent, modulus) for exponent in range(rows.shape[1] - 1)],
        np.int64,
    )
    hashes = np.zeros(rows.shape, np.int32)
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        batch_slice = slice(start, start + _ROWS_PER_BATCH)
        hashes[batch_slice, 1:] = (
            np.cumsum(rows[batch_slice, :-1] * powers, axis=1) % modulus
        )
    return hashes


def _merge_sort(suffixes: _HashedSuffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Sort all groups at once with bottom-up merge sort, placing each suffix by binary search in the paired run."""
    positions = np.arange(len(suffixes.lengths))
    sizes = np.diff(group_offsets, append=len(positions))
    group_starts = np.repeat(group_offsets, sizes)
    group_ends = np.repeat(group_offsets + sizes, sizes)
    order, run_length = positions, 1
    while run_length < sizes.max():
        starts = positions - (positions - group_starts) % (2 * run_length)
        midpoints = np.minimum(starts + run_length, group_ends)
        ends = np.minimum(starts + 2 * run_length, group_ends)
        in_right_run = positions >= midpoints
        low = np.where(in_right_run, starts, midpoints)
        high = np.where(in_right_run, midpoints, ends)
        while len(active := np.flatnonzero(low < high)):
            probes = (low[active] + high[active]) // 2
            # Break ties in favour of the left run to keep the sort stable.
            probe_precedes = (
                suffixes.compare(order[probes], order[active]) < in_right_run[active]
            )
            low[active[probe_precedes]], high[active[~probe_precedes]] = (
                probes[probe_precedes] + 1,
                probes[~probe_precedes],
            )
        # Sort by target position instead of scattering, so a hash collision cannot drop a suffix.
        order = order[np.argsort(positions + low - midpoints, kind="stable")]
        run_length = 2 * run_length
    return order
