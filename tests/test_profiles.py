import os
import sys
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.support.frames import (
    MONDAY,
    TUESDAY,
    row_multiset,
    core,
    collect_records,
    run_sql,
    values,
)
from tillhouse.functions.embeddings import (
    EMBEDDING_DIM,
    SentenceModel,
    embed,
    hashed_words,
)
from tillhouse.plans.profile_store import ProfileStore
from tillhouse.queries import retrieval
from tillhouse.queries.summaries import CANCELLATION_RATE_SQL

_REVENUE = "coalesce(sum(total_amount), 0)"
_PURCHASES = "FILTER (is_cancellation IS NOT true)"
_ENTITY_LINES = """(
    SELECT unnest(['customer', 'product', 'day']) AS kind,
           unnest([customer_id, stock_code, transaction_timestamp::DATE::VARCHAR]) AS entity_key, *
    FROM clean_transactions) WHERE entity_key IS NOT NULL"""


@pytest.mark.parametrize(
    "query, figures",
    [
        (
            retrieval.customer_profiles,
            f"""customer_id AS entity, count(DISTINCT invoice_no), count(*), {_REVENUE},
                count(*) FILTER (is_cancellation),
                min(transaction_timestamp) {_PURCHASES}, max(transaction_timestamp) {_PURCHASES}""",
        ),
        (
            retrieval.product_profiles,
            f"""stock_code AS entity, max(description), sum(quantity)::BIGINT, {_REVENUE}, count(*),
                {CANCELLATION_RATE_SQL}""",
        ),
        (
            retrieval.daily_narratives,
            f"""transaction_timestamp::DATE AS entity, {_REVENUE}, count(DISTINCT invoice_no),
                count(DISTINCT customer_id), count(*) FILTER (is_cancellation)""",
        ),
    ],
    ids=["customers", "products", "days"],
)
def test_profile_metrics_match_sql_and_appear_in_summary(
    spark, awkward_dir, query, figures
):
    result = query(spark, awkward_dir).toArrow()
    sql = (
        f"SELECT {figures} FROM clean_transactions WHERE entity IS NOT NULL GROUP BY 1"
    )
    assert row_multiset(result.drop_columns("summary")) == row_multiset(
        run_sql(awkward_dir, sql)
    )
    for row in collect_records(result):
        expected_values = (
            v.date() if name.endswith("_at") else v
            for name, v in row.items()
            if v is not None
        )
        assert all(str(value) in row["summary"] for value in expected_values)


def test_each_profile_has_unique_normalized_embedding(spark, small_dir):
    profiles_df = retrieval.embed_profiles(spark, small_dir)
    entities = run_sql(
        small_dir, f"SELECT DISTINCT kind, entity_key FROM {_ENTITY_LINES}"
    )
    assert row_multiset(profiles_df.select("kind", "entity_key")) == row_multiset(
        entities
    )
    vectors = np.array(values(profiles_df, "embedding"))
    assert np.unique(vectors, axis=0).shape == (entities.num_rows, EMBEDDING_DIM)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-5)


def test_hashed_embedding_is_independent_of_batch():
    texts = ["", "copper planter", "...", "Crème 12", "planter"]
    batch_vectors = hashed_words(texts)
    assert batch_vectors.any(axis=1).all()
    assert all(
        (hashed_words([text])[0] == vector).all()
        for text, vector in zip(texts, batch_vectors)
    )


@pytest.mark.parametrize(
    "vector", [[1.0], [0.0] * EMBEDDING_DIM, [np.nan] * EMBEDDING_DIM]
)
def test_invalid_encoder_output_fails_job(spark, vector):
    with pytest.raises(PythonException, match="The encoder"):
        core(spark, {}).select(
            embed("description", lambda texts: [vector] * len(texts))
        ).collect()


def test_sentence_model_is_lazily_loaded_once(monkeypatch):
    mock_package = Mock()
    monkeypatch.setitem(sys.modules, "sentence_transformers", mock_package)
    encoder = SentenceModel("/models/small")
    mock_package.SentenceTransformer.assert_not_called()
    encoder(["a"])
    assert (
        encoder(["b"])
        is mock_package.SentenceTransformer.return_value.encode.return_value
    )
    mock_package.SentenceTransformer.assert_called_once_with("/models/small")


def test_sentence_model_is_loaded_once_per_worker(spark, tmp_path):
    class StubModel:
        def __init__(self, path):
            with open(path, "a") as load_log:
                print(os.getpid(), file=load_log)
            self.encode = hashed_words

    model = SentenceModel(str(tmp_path / "loads"))

    def encode_with_stub(texts):
        sys.modules["sentence_transformers"] = SimpleNamespace(
            SentenceTransformer=StubModel
        )
        return model(texts)

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    spark.range(num_tasks, numPartitions=num_tasks).select(
        embed(col("id").cast("string"), encode_with_stub)
    ).collect()
    worker_pids = (tmp_path / "loads").read_text().split()
    assert len(worker_pids) == len(set(worker_pids)) < num_tasks


def test_incremental_refresh_embeds_only_changed_profiles_and_matches_rebuild(
    spark, warehouse
):
    def encode_or_fail_on_unchanged(texts):
        if any("untouched" in text for text in texts):
            raise ValueError("An untouched profile was embedded again")
        return hashed_words(texts)

    lines_df = core(
        spark,
        {"stock_code": "untouched"},
        {},
        {"customer_id": "9", "processed_at": MONDAY},
    )
    store = ProfileStore(warehouse, hashed_words)
    store.rebuild(lines_df.filter(col("transaction_id") < 3), MONDAY)
    initial_files = set(store.read().inputFiles())
    ProfileStore(warehouse, encode_or_fail_on_unchanged).refresh(
        lines_df, MONDAY, TUESDAY
    )
    assert initial_files < set(store.read().inputFiles())
    refreshed_rows = row_multiset(store.read().drop("created_at", "refreshed_at"))
    store.rebuild(lines_df, TUESDAY)
    assert refreshed_rows == row_multiset(
        store.read().drop("created_at", "refreshed_at")
    )


def test_refresh_reports_change_type_per_profile(spark, awkward_dir):
    new_count_sql = f"count(*) FILTER (processed_at >= '{retrieval.NEW_LINES_SINCE}')"
    change_type_sql = f"CASE {new_count_sql} WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END"
    sql = f"SELECT kind, entity_key, {change_type_sql}, count(*), {_REVENUE} FROM {_ENTITY_LINES} GROUP BY 1, 2"
    result = retrieval.refresh_profile_store(spark, awkward_dir)
    assert row_multiset(result.drop("summary")) == row_multiset(
        run_sql(awkward_dir, sql)
    )
