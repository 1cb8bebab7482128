from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, collect_rows
from tillhouse.llm import documents as library
from tillhouse.runtime import materialize


@pytest.mark.parametrize(
    "filter_words", [2**20, 0], ids=["filtered", "too many for a filter"]
)
def test_join_findings_returns_each_document_once_with_matching_finding(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(library, "_MAX_FILTER_WORDS", filter_words)
    rows = [(n if n % 7 else None, f"text {n}") for n in range(2_000)] + [
        (5, "text 5"),
        (5, None),
    ]
    docs = documents(spark, rows)
    findings_df = materialize(
        library.select_texts(docs).filter(col("text").endswith("5")).distinct(),
        "findings",
    )
    expected = Counter(
        (doc_id, text, text if text and text.endswith("5") else None)
        for doc_id, text in rows
    )
    assert (
        collect_rows(
            library.join_findings(docs, findings_df),
            "doc.doc_id",
            "doc.text",
            "found.text",
        )
        == expected
    )
