"""Exact nearest-neighbour search over sparse unit vectors, using a block-max inverted index.

Examples are grouped into blocks by id, and each term's posting list stores its maximum weight per
block (Ding and Suel, 2011). This gives an upper bound on the cosine similarity of every example in
a block, so a search scores blocks by descending bound and stops when none can improve the top k.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillhouse.llm.blocks import lengths_to_offsets, run_starts

EXAMPLES_PER_BLOCK = 64
# Rank similarities at nine decimal places so that floating-point noise doesn't break ties between equal examples.
_DECIMALS = 9
_INITIAL_BLOCKS = 4


class BlockMaxIndex(NamedTuple):
    """Postings sorted by term and example. A segment is one term's postings within one block."""

    term_segments: np.ndarray
    segment_blocks: np.ndarray
    segment_maxima: np.ndarray
    segment_postings: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        example_ids: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ) -> BlockMaxIndex:
        """Build an index from parallel arrays of example ids, term ids and positive weights."""
        order = np.lexsort((example_ids, term_ids))
        example_ids = example_ids[order]
        term_ids = term_ids[order].astype(np.int64)
        weights = weights[order]
        blocks = example_ids // EXAMPLES_PER_BLOCK
        segment_starts = run_starts(term_ids << 32 | blocks)
        return cls(
            term_segments=np.searchsorted(
                term_ids[segment_starts], np.arange(n_terms + 1)
            ),
            segment_blocks=blocks[segment_starts].astype(np.int32),
            segment_maxima=np.maximum.reduceat(weights, segment_starts),
            segment_postings=np.append(segment_starts, len(weights)),
            examples=example_ids.astype(np.int32),
            weights=weights,
        )

    def nearest(
        self, term_ids: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of up to ``count`` examples that share a term with the query.

        Results are sorted by descending similarity, with ties broken by ascending example id.
        """
        segments, term_indices = _expand_ranges(
            self.term_segments[term_ids], self.term_segments[term_ids + 1]
        )
        query_weights = weights[term_indices]
        blocks = self.segment_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.segment_maxima[segments]
        ).round(_DECIMALS)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        similarities = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            slots = np.full(len(upper_bounds), -1)
            slots[batch] = np.arange(len(batch))
            selected = np.flatnonzero(slots[blocks] >= 0)
            postings, range_ids = _expand_ranges(
                self.segment_postings[segments[selected]],
                self.segment_postings[segments[selected] + 1],
            )
            score_indices = (
                slots[blocks[selected]][range_ids] * EXAMPLES_PER_BLOCK
                + self.examples[postings] % EXAMPLES_PER_BLOCK
            )
            scores = np.bincount(
                score_indices,
                query_weights[selected][range_ids] * self.weights[postings],
            ).round(_DECIMALS)
            hits = np.flatnonzero(scores)

            top_ids = np.append(
                top_ids,
                batch[hits // EXAMPLES_PER_BLOCK] * EXAMPLES_PER_BLOCK
                + hits % EXAMPLES_PER_BLOCK,
            )
            similarities = np.append(similarities, scores[hits])
            top_indices = np.lexsort((top_ids, -similarities))[:count]
            top_ids = top_ids[top_indices]
            similarities = similarities[top_indices]
            batch_size = 4 * batch_size
            if len(top_ids) == count:
                can_win_tie = (upper_bounds[pending] == similarities[-1]) & (
                    pending * EXAMPLES_PER_BLOCK < top_ids[-1]
                )
                pending = pending[
                    (upper_bounds[pending] > similarities[-1]) | can_win_tie
                ]
        return top_ids, similarities


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return every position in the half-open ranges, and the index of the range each belongs to."""
    range_ids = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_ids],
        range_ids,
    )
