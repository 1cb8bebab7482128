import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    prose,
    collect_rows,
)
from tests.llm.sequences import TOKENIZER, validate_and_count_sequences, expected_pieces
from tillhouse.llm import packing
from tillhouse.llm.tokenizing import get_tokenizer_path


def _pack_documents(docs, capacity):
    return packing.pack_pieces(
        packing.tokenize_and_chunk(docs, get_tokenizer_path(TOKENIZER), capacity, 2),
        capacity,
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_best_fit_combination_is_optimal(lengths, capacity):
    best_fit = packing.find_best_fit_combination(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert best_fit <= Counter(lengths) and sum(best_fit.elements()) == max(
        total for total in sums if total <= capacity
    )


def test_plan_bins_uses_fewer_bins_than_longest_first():
    assert list(packing.plan_bins({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


def test_plan_bins_scales_to_trillions_of_pieces_with_minimal_waste():
    counts = {
        length: Random(length).randrange(10**12) // (50 + length)
        for length in range(1, 1_025)
    }
    plan = list(packing.plan_bins(counts, 1_024))
    packed_counts = Counter()
    for combination, n_bins in plan:
        packed_counts.update(
            {length: copies * n_bins for length, copies in combination.items()}
        )
    assert packed_counts == counts and len(plan) < 5_000
    assert sum(n_bins for _, n_bins in plan) * 1_024 < 1.001 * sum(
        length * count for length, count in counts.items()
    )


def test_sequences_contain_every_token_once_and_are_nearly_full(spark):
    rows = [(n, prose(n, Random(n).randrange(60))) for n in range(300)]
    packed_df = _pack_documents(documents(spark, rows), 128)
    pieces = list(expected_pieces(rows, 128))
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == Counter(pieces)
    assert validate_and_count_sequences(packed_df, 128) <= 1.03 * math.ceil(
        sum(piece[3] for piece in pieces) / 128
    )
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids").keys()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_packing_handles_skewed_lengths_and_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 20 + 1) AS length", "0 AS offset", "0 AS rank"
    )
    packed_df = packing.pack_pieces(pieces_df, 20)
    assert (
        validate_and_count_sequences(packed_df, 20) > 0
        and len(collect_rows(packed_df, "id")) == 3_000
    )
    assert collect_rows(
        packing.pack_pieces(pieces_df.repartition(5), 20)
    ) == collect_rows(packed_df)


def test_rejects_pieces_with_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.sql("SELECT explode(array(0, 5, 11, NULL)) AS length"), 10
        )


def test_handles_edge_cases_and_empty_input(spark):
    packed_df = _pack_documents(edge_case_documents(spark), 1_024)
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == Counter(
        expected_pieces(EDGE_CASE_ROWS, 1_024)
    )
    assert validate_and_count_sequences(packed_df, 1_024) > 0
    assert not collect_rows(_pack_documents(documents(spark, []), 1_024))
