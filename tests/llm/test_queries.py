"""Validate the queries on a full dataset against reference SQL, brute-force results or held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.llm.corpora import collect_rows
from tests.llm.sequences import validate_and_count_sequences, expected_pieces
from tillhouse.llm import queries
from tillhouse.llm.datasets import read_table
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.sources.datasets import get_dataset_path


def _run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_dataset_path(data_dir, name)}'"
            )
        return connection.sql(sql).fetchall()


def _sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def rows(small_dir):
    return _run_sql(small_dir, "SELECT doc_id, text FROM documents")


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.embedding_duplicates, queries.EMBEDDING_DUPLICATES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["embedding_duplicates", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, small_dir, query, sql):
    assert collect_rows(query(spark, small_dir)) == Counter(_run_sql(small_dir, sql))


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores = (
        queries.toxicity_scores(spark, large_dir)
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert scores["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores["doc_id"]
    ]
    held_out = scores[scores["held_out"]]
    true_positives = (held_out["predicted"] & held_out["toxic"]).sum()
    assert (
        true_positives / held_out["predicted"].sum() >= 0.9
        and true_positives / held_out["toxic"].sum() >= 0.85
    )


def test_packed_sequence_count_is_near_optimal(spark, small_dir, rows):
    packed_df = queries.packed_sequences(spark, small_dir)
    pieces = list(expected_pieces(rows, 1_024))
    assert collect_rows(packed_df.drop("sequence_id", "offset")) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in pieces
    )
    assert (
        validate_and_count_sequences(packed_df, 1_024)
        <= 1.01 * sum(piece[3] for piece in pieces) / 1_024
    )


def test_quality_verdicts_reject_bad_and_keep_good_documents(spark, large_dir):
    evaluated_df = queries.quality_verdicts(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        evaluated_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


def test_repeated_byte_strings(spark, small_dir, rows):
    deduplicated = brute_force.dedup_byte_windows(rows, 400)
    expected = Counter(
        (doc_id, size, size - len(remaining), n_runs, _sha256_hex(remaining))
        for doc_id, size, n_runs, remaining in deduplicated
    )
    assert collect_rows(queries.repeated_byte_strings(spark, small_dir)) == expected


def test_simhash_duplicates(spark, small_dir, rows):
    ids, fingerprints = zip(
        *((doc_id, brute_force.simhash(text)) for doc_id, text in rows)
    )
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        brute_force.hamming_components(ids, fingerprints),
    )
    assert collect_rows(queries.simhash_duplicates(spark, small_dir)) == Counter(
        expected
    )


def test_sentencepiece_round_trip(spark, small_dir, rows):
    result_df = queries.sentencepiece_round_trip(spark, small_dir)
    assert collect_rows(result_df, "parity", "round_trip") == {(True, True): len(rows)}


def test_secret_spans(spark, small_dir, rows):
    results_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, small_dir).collect()
    }
    for doc_id, text in rows:
        spans, row = brute_force.pattern_spans(text), results_by_id.pop(doc_id)
        expected_spans = ["{}:{}:{}".format(*span) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert row[1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            _sha256_hex(",".join(expected_spans).encode()),
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected_spans
        assert bool(row.spans) == bool(expected_spans)
    assert not results_by_id


def test_token_counts(spark, small_dir, rows):
    ids, texts = zip(*rows)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    token_counts = np.array(
        [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    )
    expected = zip(
        ids,
        (len(text.encode()) for text in texts),
        token_counts.tolist(),
        (token_counts > 2_048).tolist(),
    )
    assert collect_rows(
        queries.token_counts(spark, small_dir).drop("n_chunks")
    ) == Counter(expected)
