"""All keys and passwords in this file are synthetic test data."""

import string
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    prose,
    collect_rows,
)
from tillhouse.llm import secret_scan
from tillhouse.llm.datasets import read_table

PARTS = [
    *"=: \"'\né😀ſK",
    "password",
    "TOKEN",
    "api_key",
    "ecret",
    "AKIA",
    "AB12CD",
    "deadbeef" * 2,
    "x/y",
]
IDENTIFIERS = """
    getElementsByClassName AbstractSingletonProxyFactoryBean MAX_BROADCAST_ROWS_PER_TASK internationalization
    src/main/resources/application test_a_replayed_batch_replaces Donaudampfschifffahrtsgesellschaft
    application/x-www-form-urlencoded quarterly-report-2024 4111222233334444 ------------------------
""".split()


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return secret_scan.train_secret_model(
        secret_scan.bootstrap_samples(read_table(spark, small_dir, "documents"))
    )


def _detection_rate(model, tokens):
    return np.mean(
        [
            any(span[0] == "random" for span in spans)
            for spans in model.spans(pa.array(tokens))
        ]
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(PARTS), max_size=30).map("".join))
def test_pattern_spans_match_brute_force(model, text):
    (spans,) = model.spans(pa.array([text]))
    assert [
        span[:3] for span in spans if span[0] != "random"
    ] == brute_force.pattern_spans(text)


@pytest.mark.parametrize(
    "letters", [string.ascii_letters + "+/", string.ascii_uppercase, "abcdef"]
)
def test_flags_unseen_random_keys(model, letters):
    keys = [
        "".join(Random(n).choices(letters + string.digits, k=28)) for n in range(500)
    ]
    assert _detection_rate(model, keys) >= 0.95


def test_does_not_flag_unseen_identifiers_or_numbers(model):
    assert _detection_rate(model, IDENTIFIERS) == 0


def test_training_labels_determine_which_tokens_are_flagged(spark):
    def train_model(*samples):
        return secret_scan.train_secret_model(
            spark.createDataFrame(samples, "text string, is_random boolean")
        )

    model = train_model(
        ("ab" * 500, True),
        ("X1" * 500, False),
        (None, True),
        ("é", False),
        ("X1" * 9_000, None),
    )
    assert (
        _detection_rate(model, ["ab" * 10]),
        _detection_rate(model, ["X1" * 10]),
    ) == (1, 0)
    assert _detection_rate(train_model(("ab" * 500, True)), ["ab" * 10]) == 0


def test_spans_use_code_point_offsets_and_redaction_merges_overlaps(spark, model):
    digest = Random(0).randbytes(16).hex()
    key = "zQ8vK2mX7pL4wR9tB3nY6cJ1"
    docs = documents(
        spark,
        [(1, f'😀 token = "{digest}" é {key}.'), (2, prose(2)), (3, "password=short")],
    )
    spans = {
        row.doc_id: [span[:3] for span in row.spans]
        for row in secret_scan.scan_secrets(docs, model).collect()
    }
    assert spans == {
        1: [("assign", 2, 43), ("hex", 11, 43), ("random", 11, 43), ("random", 47, 71)],
        2: [],
        3: [],
    }
    expected = ['😀 [REDACTED]" é [REDACTED].', prose(2), "password=short"]
    redacted = collect_rows(secret_scan.redact_secrets(docs, model), "text", "n_chars")
    assert redacted == Counter((text, len(text)) for text in expected)


def test_handles_edge_cases_and_empty_input(spark):
    for docs, rows in (
        (edge_case_documents(spark), EDGE_CASE_ROWS),
        (documents(spark, []), []),
    ):
        scanned_df = secret_scan.scan_secrets(
            docs, secret_scan.train_secret_model(secret_scan.bootstrap_samples(docs))
        )
        pattern_matches = Counter(
            (row[0], *(s[:3] for s in row.spans if s.kind != "random"))
            for row in scanned_df.collect()
        )
        assert pattern_matches == Counter(
            (doc_id, *brute_force.pattern_spans(text)) for doc_id, text in rows
        )
