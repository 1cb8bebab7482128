import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    labels,
    edge_case_documents,
    prose,
    collect_rows,
)
from tillhouse.llm import block_max
from tillhouse.llm.terms import STEM_LENGTHS, select_significant_terms
from tillhouse.llm.toxicity import ClassifierLimits, score_toxicity

# Synthetic insults used only in tests.
INSULTS = ["Grumbo", "SNORKLE", "zibbet", "wäffling"]
N_DOCS, N_LABELLED = 900, 600


def _is_toxic(n):
    return n % 6 == 0


def _make_text(n):
    return prose(n) + "".join(
        f" «{insult}»!" for insult in Random(n).choices(INSULTS, k=3 * _is_toxic(n))
    )


def _term_counts(text, vocabulary):
    def find_longest_stem(word):
        stems = (
            f"{word[:length]}*"
            for length in reversed(STEM_LENGTHS)
            if len(word) > length
        )
        return next((stem for stem in stems if stem in vocabulary), None)

    words = re.findall(r"[^\W_]+", text.lower())
    return Counter([*words, *map(find_longest_stem, words)])


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of distinct texts, labelled near-duplicates of a toxic text, and finally an unseen inflection."""
    texts = [
        *map(_make_text, range(N_DOCS)),
        *(make_near_duplicate(_make_text(0), n) for n in range(450)),
        f"{prose(-1)} zibbets",
    ]
    label_rows = [(n, 1, int(_is_toxic(n))) for n in range(N_LABELLED)] + [
        (N_DOCS + n, 1, 1) for n in range(450)
    ]
    return texts, documents(spark, list(enumerate(texts))), labels(spark, label_rows)


@pytest.fixture(scope="module")
def scored(corpus):
    return score_toxicity(*corpus[1:]).orderBy("doc_id").collect()


def _sparse_unit_rows(seed, count):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 3, (count, 30)) * (
        rng.random((count, 30)) < 0.5 / np.arange(1, 31)
    )
    matrix = matrix[matrix.any(axis=1)]
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_index(matrix):
    return block_max.BlockMaxIndex.build(
        *np.nonzero(matrix), matrix[np.nonzero(matrix)], matrix.shape[1]
    )


@pytest.mark.parametrize("count", [1, 10, 5_000])
def test_index_returns_exact_nearest_neighbours_and_breaks_ties_by_id(count):
    examples = _sparse_unit_rows(0, 3_000)
    index = _build_index(examples)
    for query in _sparse_unit_rows(1, 100):
        cosines = (examples @ query).round(9)
        expected_ids = np.argsort(-cosines, kind="stable")[
            : min(count, np.count_nonzero(cosines))
        ]
        actual_ids, actual_cosines = index.nearest(
            np.flatnonzero(query), query[query > 0], count
        )
        assert actual_ids.tolist() == expected_ids.tolist() and np.allclose(
            actual_cosines, cosines[expected_ids]
        )


def test_prunes_blocks_that_cannot_reach_top_k():
    weights = np.linspace(1, 0.1, 100 * block_max.EXAMPLES_PER_BLOCK)
    index = _build_index(weights[:, None])
    truncated_index = index._replace(weights=weights[: len(weights) // 10])
    assert truncated_index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        0,
        1,
        2,
    ]


def test_classifies_unlabelled_texts_with_calibrated_scores(scored):
    scores = np.array([row.score for row in scored[N_LABELLED:N_DOCS]])
    true_labels = np.array([_is_toxic(n) for n in range(N_LABELLED, N_DOCS)])
    assert ((scores >= 0.3) == true_labels).all()
    assert np.mean((scores - true_labels) ** 2) < 0.01


def test_unseen_inflection_is_matched_by_stem(scored):
    assert scored[-1].score >= 0.3 and "zibbe*" in scored[-1].terms


def test_neighbour_cosines_match_tfidf_over_full_corpus(corpus, scored):
    vocabulary = sorted({term for row in scored for term in row.terms})
    term_counts = [_term_counts(text, vocabulary) for text in corpus[0]]
    idf = [
        1
        + math.log((1 + len(term_counts)) / (1 + sum(term in tf for tf in term_counts)))
        for term in vocabulary
    ]
    vectors = (
        np.array(
            [
                [tf[term] and 1 + math.log(tf[term]) for term in vocabulary]
                for tf in term_counts
            ]
        )
        * idf
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    indexed_ids = sorted(
        {neighbour.doc_id for row in scored for neighbour in row.neighbours}
    )
    for row, vector in zip(scored, vectors):
        cosines = [neighbour.cosine for neighbour in row.neighbours]
        assert cosines == pytest.approx(
            [vectors[neighbour.doc_id] @ vector for neighbour in row.neighbours]
        )
        assert cosines == pytest.approx(
            sorted(filter(None, vectors[indexed_ids] @ vector), reverse=True)[:10]
        )


def test_scores_are_independent_of_partitioning_and_other_columns(corpus, scored):
    _, docs, labels_df = corpus
    result = score_toxicity(
        docs.repartition(7).withColumn("lang", rand().cast("string")),
        labels_df.repartition(2),
    )
    assert result.orderBy("doc_id").collect() == scored


def test_index_respects_size_limits(corpus):
    rows = score_toxicity(
        *corpus[1:],
        1_000,
        false_discovery_rate=1,
        limits=ClassifierLimits(300, 100, 400),
    ).collect()
    terms = {row.doc_id: row.terms for row in rows}
    indexed_ids = {neighbour.doc_id for row in rows for neighbour in row.neighbours}
    assert (
        len(set().union(*terms.values())) <= 100
        and 300 < sum(len(terms[n]) for n in indexed_ids) <= 400
    )
    # Stems always shadowed by longer ones never appear in the output, so check the vocabulary size separately.
    assert (
        len(
            select_significant_terms(
                corpus[1].withColumn("label", col("doc_id") % 2), 100, 1
            )
        )
        == 100
    )


def test_edge_case_rows_empty_labels_and_empty_input(spark):
    docs = edge_case_documents(spark)
    labels_df = labels(
        spark, [(None, 0, 1), (1, 0, None), (2, 0, 0), (9, 0, 0), (9, 0, 1)]
    )
    scores = collect_rows(
        score_toxicity(docs, labels_df), "doc_id", col("score").between(0, 1)
    )
    assert scores == Counter((doc_id, True) for doc_id, _ in EDGE_CASE_ROWS)
    assert set(collect_rows(score_toxicity(docs, labels(spark, [])), "score")) == {
        (0.0,)
    }
    assert not collect_rows(score_toxicity(documents(spark, []), labels_df), "score")
