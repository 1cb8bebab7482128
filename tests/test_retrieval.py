import re
import time
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tests.support.frames import (
    MONDAY,
    row_multiset,
    create_df,
    collect_records,
    run_sql,
    staged,
    values,
)
from tests.support.vectors import unit_vectors
from tillhouse.functions.embeddings import hashed_words
from tillhouse.plans.load import load_lines
from tillhouse.plans.profile_store import ProfileStore
from tillhouse.plans.retrieval import (
    RETRIEVAL_AUDIT,
    SEARCH_INDEX,
    audit_retrieval,
    refresh_knowledge_base,
    retrieve_context,
)
from tillhouse.queries import retrieval, trial
from tillhouse.schemas import QUESTIONS
from tillhouse.sources.datasets import read_dataset

# Entities with a line matching a question's filters, plus the product descriptions from all of their lines.
_ADMITTED_SQL = """
WITH lines AS (
    SELECT unnest(['customer', 'product', 'day']) AS kind, transaction_timestamp::DATE AS day,
           unnest([customer_id, stock_code, day::VARCHAR]) AS entity_key, country, description
    FROM clean_transactions
), admitted AS (
    SELECT DISTINCT question_id, lines.kind, entity_key FROM questions JOIN lines
    ON coalesce(questions.kind = lines.kind, true) AND (questions.country IS NULL OR questions.country = lines.country)
    AND coalesce(day >= from_date, true) AND coalesce(day <= until_date, true)
)
FROM admitted JOIN (SELECT kind, entity_key, string_agg(DISTINCT lower(description)) AS goods FROM lines GROUP BY ALL)
USING (kind, entity_key)
"""


def _make_failing_encoder(trigger_word):
    def encode(texts):
        if any(trigger_word in text for text in texts):
            raise ValueError(f"A text with {trigger_word} was embedded")
        return hashed_words(texts)

    return encode


def _snapshot_knowledge_base(warehouse):
    profiles_df = ProfileStore(warehouse).read().drop("created_at", "refreshed_at")
    return row_multiset(profiles_df), row_multiset(warehouse.table(SEARCH_INDEX).read())


def test_retrieved_context_respects_filters_and_mentions_queried_products(
    spark, large_dir
):
    eligible_by_question = defaultdict(dict)
    results_by_question = defaultdict(list)
    for row in collect_records(run_sql(large_dir, _ADMITTED_SQL)):
        eligible_by_question[row["question_id"]][row["kind"], row["entity_key"]] = (
            row["goods"] or ""
        )
    for row in collect_records(
        retrieval.semantic_question_search(spark, large_dir).orderBy("place")
    ):
        results_by_question[row["question_id"]].append(row)
    assert results_by_question.keys() == eligible_by_question.keys()

    top_result_hits = []
    for question_id, rows in results_by_question.items():
        entities, eligible = {
            (row["kind"], row["entity_key"]) for row in rows
        }, eligible_by_question[question_id]
        assert entities <= eligible.keys() and len(entities) == len(rows) == min(
            5, len(eligible)
        )
        assert rows[0]["latency_ms"] > 0
        product_match = re.match(
            r".* (?:the|an?|our) (.+?)(?: range doing)?[.?]$", rows[0]["question"]
        )
        if product_match and any(
            product_match[1] in descriptions
            for (kind, _), descriptions in eligible.items()
            if kind != "day"
        ):
            top_result_hits.append(product_match[1] in rows[0]["context"].lower())
    assert len(top_result_hits) > 50 and np.mean(top_result_hits) >= 0.8


def test_retrieves_customer_by_least_purchased_product(spark, warehouse):
    descriptions = (
        ["oak tray"] * 4 + ["tin jug"] * 3 + ["wool rug"] * 2 + ["canvas bolster"]
    )
    lines = [
        *({"description": name} for name in descriptions),
        {"customer_id": "9", "description": "canvas bag"},
    ]
    load_lines(warehouse, staged(spark, *lines), MONDAY)
    refresh_knowledge_base(warehouse, MONDAY)
    question = {
        "question_id": 1,
        "question": "Who is ordering the canvas bolster?",
        "kind": "customer",
    }
    results = values(
        retrieve_context(warehouse, create_df(spark, QUESTIONS, [question]), MONDAY),
        "place",
        "context",
    )
    assert results == [
        (1, "Customer 412 keeps ordering the canvas bolster."),
        (2, "Customer 9 keeps ordering the canvas bag."),
    ]


def test_audit_log_records_every_hybrid_search_and_is_append_only(spark, awkward_dir):
    questions_df, profiles_df = (
        read_dataset(spark, awkward_dir, name)
        for name in ("questions", "profile_vectors")
    )
    expected = defaultdict(list)
    vectors = unit_vectors(profiles_df, "profile_id")
    for row in collect_records(
        run_sql(awkward_dir, f"FROM ({retrieval.HYBRID_SEARCH_SQL}) ORDER BY place")
    ):
        expected[row["question_id"]].append(row)
    warehouse = trial.create_seeded_warehouse(spark, awkward_dir, "clean_transactions")
    start = time.perf_counter()
    audit_df = audit_retrieval(warehouse, questions_df, profiles_df, MONDAY)
    elapsed = time.perf_counter() - start

    assert values(audit_df, "question_id", "question") == values(
        questions_df, "question_id", "question"
    )
    for row in collect_records(audit_df):
        ids, scores = (
            [result[name] for result in expected[row["question_id"]]]
            for name in ("profile_id", "score")
        )
        similarities = [vectors[a] @ vectors[b] for a, b in combinations(ids, 2)]
        assert (row["result_count"], row["profile_ids"], row["scores"]) == (
            len(ids),
            ids,
            pytest.approx(scores),
        )
        metrics = (
            max(scores, default=None),
            np.mean(scores) if ids else None,
            np.mean(similarities) if similarities else None,
        )
        assert (
            row["best_score"],
            row["mean_score"],
            row["coherence"],
        ) == pytest.approx(metrics)
        assert 0 < row["latency_ms"] <= 1_000 * elapsed and row["logged_at"] == MONDAY
    rerun_audit_df = audit_retrieval(warehouse, questions_df, profiles_df, MONDAY)
    assert row_multiset(warehouse.table(RETRIEVAL_AUDIT).read()) == row_multiset(
        audit_df
    ) + row_multiset(rerun_audit_df)


def test_index_stores_passage_embeddings_as_bytes(spark, warehouse):
    load_lines(
        warehouse,
        staged(
            spark, *({"description": name} for name in "urn urn bag jug mug".split())
        ),
        MONDAY,
    )
    refresh_knowledge_base(warehouse, MONDAY, hashed_words)
    embeddings_by_passage = dict(
        values(warehouse.table(SEARCH_INDEX).read(), "context", "embedding")
    )
    purchase_passages = {
        "Customer 412 keeps ordering the urn, bag, jug.",
        "Customer 412 keeps ordering the mug.",
    }
    assert (
        purchase_passages < embeddings_by_passage.keys()
        and len(embeddings_by_passage) == 5
    )
    for embedding, vector in zip(
        embeddings_by_passage.values(), hashed_words(list(embeddings_by_passage))
    ):
        assert np.frombuffer(embedding, np.float32) == pytest.approx(
            vector / np.linalg.norm(vector), abs=1e-7
        )
