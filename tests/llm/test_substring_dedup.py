from collections import Counter
from random import Random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    edge_case_documents,
    prose,
    collect_rows,
)
from tillhouse.llm import fragments
from tillhouse.llm.documents import select_texts
from tillhouse.llm.minimisers import SeedOrder
from tillhouse.llm.substring_dedup import (
    _EarlierPassageSearch,
    remove_repeated_passages,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def test_keeps_passage_in_first_document_and_requires_full_window_match(spark):
    passage = prose("passage", 50).split()
    rows = [
        (3, "x  " + "\t".join(passage) + "\ny"),
        (1, " ".join(passage * 2)),
        (2, " ".join(passage[:49])),
        (4, " ".join(passage).upper()),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert [result[doc_id].n_removed for doc_id in (1, 2, 3, 4)] == [0, 0, 50, 0]
    assert (result[3].text, [tuple(span) for span in result[3].spans]) == (
        "x y",
        [(1, 51)],
    )


@pytest.mark.parametrize(
    "window, minimiser, bucket_rows", [(8, 2, 16_384), (8, 1, 4), (1, 1, 4)]
)
def test_small_vocabulary_matches_brute_force(
    spark, tiny_batches, window, minimiser, bucket_rows
):
    rng = Random(window)
    rows = [
        (rng.randrange(500), " ".join(rng.choices("abc", k=rng.randrange(60))))
        for _ in range(120)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), window, minimiser, bucket_rows
    )
    assert collect_rows(result, *RESULT_COLUMNS) == Counter(
        brute_force.dedup_passages(rows, window)
    )


def test_many_exact_and_near_duplicates_match_brute_force(spark, tiny_batches):
    base = prose("base", 200)
    rows = list(
        enumerate(
            text
            for n in range(100)
            for text in (make_near_duplicate(base, n, 2), base, prose(n))
        )
    )[::-1]
    result = remove_repeated_passages(documents(spark, rows), bucket_rows=16)
    assert collect_rows(result, *RESULT_COLUMNS) == Counter(
        brute_force.dedup_passages(rows, 50)
    )


@pytest.mark.parametrize(
    "text, most_fragments",
    [
        (lambda n: f"{prose(n, 30)} {prose('shared', 30)} {prose(n + 0.5, 30)}", 1_200),
        (lambda n: " ".join(Random(n).choices("ab", k=90)), 3_000),
    ],
    ids=["one shared phrase", "only common seeds"],
)
def test_seeds_shared_by_all_documents_do_not_skew_buckets(spark, text, most_fragments):
    docs = select_texts(documents(spark, [(n, text(n)) for n in range(300)]))
    search = _EarlierPassageSearch(50, [5, 40, 50], one_anchor=False)
    input_batch = docs.toArrow().combine_chunks().to_batches()[0]

    def get_bucket_sizes(seed_order):
        fragment_batches = fragments._extract_fragments(
            input_batch, search, search.seed_lengths, seed_order
        )
        return Counter(
            minimiser
            for batch in fragment_batches
            for minimiser in batch["minimiser"].to_pylist()
        ).values()

    balanced_sizes = get_bucket_sizes(fragments._build_seed_order(docs, search, 64))
    assert (
        max(get_bucket_sizes(SeedOrder())) > 64 > max(balanced_sizes)
        and sum(balanced_sizes) < most_fragments
    )


def test_edge_case_rows_and_empty_input(spark):
    result = remove_repeated_passages(edge_case_documents(spark))
    assert collect_rows(result, *RESULT_COLUMNS) == Counter(
        brute_force.dedup_passages(EDGE_CASE_ROWS, 50)
    )
    assert not collect_rows(
        remove_repeated_passages(documents(spark, [])), *RESULT_COLUMNS
    )
