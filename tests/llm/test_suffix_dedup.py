from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    edge_case_documents,
    prose,
    collect_rows,
)
from tillhouse.llm import suffix_sort
from tillhouse.llm.suffix_dedup import cut_repeated_text, remove_repeated_bytes


def _run_dedup(docs, *limits):
    return collect_rows(
        remove_repeated_bytes(docs, *limits), "doc_id", "n_bytes", size("spans"), "kept"
    )


def _assert_sorted(grouped_suffixes, **options):
    groups, suffixes = zip(*grouped_suffixes)
    suffix_array = suffix_sort.sort_suffixes(suffixes, np.array(groups), **options)
    ordered = [grouped_suffixes[row] for row in np.argsort(suffix_array.ranks)]
    assert ordered == sorted(grouped_suffixes)
    expected_lcp = [
        len(commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(ordered, ordered[1:])
    ]
    assert suffix_array.shared.tolist() == [-1, *expected_lcp]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.lists(st.sampled_from(b"\0 \xff")).map(bytes)),
        min_size=1,
    )
)
def test_suffixes_sort_in_byte_order(grouped_suffixes):
    _assert_sorted(sorted(grouped_suffixes, key=lambda pair: pair[0]))


def test_hash_collisions_are_detected_and_do_not_affect_result(monkeypatch):
    check_results = []
    original_confirms = suffix_sort._HashedSuffixes.confirms
    rng = Random(0)

    def spy_confirms(*args):
        check_results.append(original_confirms(*args))
        return check_results[-1]

    monkeypatch.setattr(suffix_sort._HashedSuffixes, "confirms", spy_confirms)
    for _ in range(20):
        _assert_sorted([(0, rng.randbytes(20)) for _ in range(16)], modulus=251)
    assert False in check_results
    with pytest.raises(RuntimeError, match="collided"):
        _assert_sorted([(0, rng.randbytes(20)) for _ in range(200)], modulus=3)


def test_removes_all_occurrences_of_repeats_spanning_a_full_window(spark):
    passage = Random(0).randbytes(200).hex()
    other_passage = Random(1).randbytes(200).hex()
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, passage[:399]),
        (4, f"{other_passage}|{other_passage}"),
        (5, "z" * 401),
    ]
    retained_bytes = dict(
        collect_rows(
            remove_repeated_bytes(documents(spark, rows)), "doc_id", "kept"
        ).keys()
    )
    assert retained_bytes == {
        1: b"<>",
        2: b"[]",
        3: passage[:399].encode(),
        4: b"|",
        5: b"",
    }


@pytest.mark.parametrize("min_bytes, bucket_rows", [(14, 16_384), (14, 4), (1, 4)])
def test_small_alphabet_matches_brute_force(
    spark, tiny_batches, min_bytes, bucket_rows
):
    rng = Random(min_bytes)
    rows = [
        (n, "".join(rng.choices("abé", [5, 5, 1], k=rng.randrange(90))))
        for n in range(80)
    ]
    expected = Counter(brute_force.dedup_byte_windows(rows, min_bytes))
    assert _run_dedup(documents(spark, rows), min_bytes, bucket_rows) == expected


def test_many_exact_and_near_duplicates_match_brute_force(spark):
    base = prose("base", 200)
    rows = list(
        enumerate(
            text
            for n in range(60)
            for text in (make_near_duplicate(base, n, 3), base, prose(n))
        )
    )
    assert _run_dedup(documents(spark, rows), 400, 16) == Counter(
        brute_force.dedup_byte_windows(rows, 400)
    )


def test_removal_leaves_no_partial_utf8_characters(spark):
    passage = Random(0).randbytes(200).hex()
    # é and ĩ end in the same byte, and 😀 and 😁 start with the same three.
    docs = documents(
        spark, [(1, f"aé{passage}😀b"), (2, f"cĩ{passage}😁d"), (3, None), (4, "é")]
    )
    assert set(collect_rows(cut_repeated_text(docs), "text", "n_chars")) == {
        ("ab", 2),
        ("cd", 2),
        (None, None),
        ("é", 1),
    }


def test_edge_case_rows_and_empty_input(spark):
    assert _run_dedup(edge_case_documents(spark)) == Counter(
        brute_force.dedup_byte_windows(EDGE_CASE_ROWS, 400)
    )
    assert not _run_dedup(documents(spark, []))
