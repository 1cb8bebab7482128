"""Index profile passages and retrieve them as context for natural-language questions."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tillhouse.functions.embeddings import TextEncoder, embed
from tillhouse.functions.times import instant
from tillhouse.functions.vectors import pack_vector_column
from tillhouse.operators import hybrid, profiles
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.profiles import ENTITY_KEY_COLUMNS
from tillhouse.operators.similarity import coherence
from tillhouse.plans.profile_store import OFFLINE_ENCODER, ProfileStore, with_embeddings
from tillhouse.runtime import materialize
from tillhouse.schemas import Field, TableSpec
from tillhouse.sources.warehouse import Warehouse

# Searchable passages: every profile's summary, plus passages covering all of each customer's products.
# The index has roughly a third as many rows as the core table, so embeddings are stored as packed binary.
SEARCH_INDEX = TableSpec(
    "passage_index",
    (
        *(
            Field(name, "string")
            for name in (*ENTITY_KEY_COLUMNS, "passage", "context")
        ),
        Field("embedding", "binary"),
    ),
    key_width=3,
)

_LOG_TABLE_OPTIONS = {
    "lineage": (Field("batch_id", "bigint"),),
    "partitions": ("batch_id",),
}
RETRIEVAL_LOG = TableSpec(
    "retrieval_log",
    (
        Field("question_id", "bigint"),
        Field("question", "string"),
        Field("place", "int"),
        Field("kind", "string"),
        Field("entity_key", "string"),
        Field("score", "double"),
        Field("context", "string"),
        Field("latency_ms", "double"),
        Field("retrieved_at", "timestamp"),
    ),
    **_LOG_TABLE_OPTIONS,
)
RETRIEVAL_AUDIT = TableSpec(
    "retrieval_audit",
    (
        Field("question_id", "bigint"),
        Field("question", "string"),
        Field("result_count", "int"),
        Field("profile_ids", "array<bigint>"),
        Field("scores", "array<double>"),
        Field("best_score", "double"),
        Field("mean_score", "double"),
        Field("coherence", "double"),
        Field("latency_ms", "double"),
        Field("logged_at", "timestamp"),
    ),
    **_LOG_TABLE_OPTIONS,
)


def refresh_knowledge_base(
    warehouse: Warehouse,
    run_time: datetime,
    encoder: TextEncoder = OFFLINE_ENCODER,
    rebuild: bool = False,
) -> None:
    """Sync the profile store, then its search index, with the core table.

    Only profiles affected by new lines are re-embedded. Pass ``rebuild=True`` after changing ``encoder``.
    """
    store = ProfileStore(warehouse, encoder)
    index = warehouse.table(SEARCH_INDEX)
    core_manifest = store.catch_up(run_time, rebuild)
    index_manifest = index.manifest()
    lines = warehouse.core.read_as_of(core_manifest)
    stored_profiles = store.read()
    changes = (
        None
        if rebuild
        else warehouse.core.changes(index_manifest.based_on, core_manifest)
    )
    if changes is None or changes.removed is not None:
        index.replace(
            _build_passage_rows(stored_profiles, lines, encoder),
            core_manifest.version,
            index_manifest,
        )
    elif index_manifest.based_on != core_manifest.version:
        # New lines never remove products, so the upsert replaces every existing passage of an affected profile.
        affected_keys = materialize(
            profiles.with_entities(changes.added)
            .select(*ENTITY_KEY_COLUMNS)
            .distinct(),
            "touched",
        )
        customers = affected_keys.filter(col("kind") == profiles.CUSTOMER).select(
            col("entity_key").alias("customer_id")
        )
        stored_profiles = stored_profiles.join(
            affected_keys, list(ENTITY_KEY_COLUMNS), "left_semi"
        )
        lines = join_lookup(lines, customers, ["customer_id"], "left_semi")
        index.patch(
            _build_passage_rows(stored_profiles, lines, encoder),
            core_manifest.version,
            index_manifest,
        )


def retrieve_context(
    warehouse: Warehouse,
    questions: DataFrame,
    run_time: datetime,
    encoder: TextEncoder = OFFLINE_ENCODER,
    count: int = 5,
) -> DataFrame:
    """Retrieve and log the most similar profiles for each question, each with its best-matching passage.

    ``encoder`` must match the one used to build the index. Profiles are filtered by the question's
    ``kind``, ``country``, ``from_date`` and ``until_date`` before ranking. Returns the log rows
    for this run, including scores and search latency.
    """
    index = warehouse.table(SEARCH_INDEX)
    log_table = warehouse.table(RETRIEVAL_LOG)
    if not index.exists():
        raise FileNotFoundError(f"No texts have been indexed in {warehouse.root}")

    def search() -> DataFrame:
        embedded_questions = materialize(
            questions.withColumn("embedding", embed("question", encoder)), "questions"
        )
        passages = index.read().withColumn(
            "profile_id", concat_ws(":", *ENTITY_KEY_COLUMNS)
        )
        return hybrid.rank_filtered_profiles(
            embedded_questions,
            passages,
            warehouse.core.read(),
            count,
            profiles.KINDS,
            passage="context",
        )

    matches, latency_ms = _run_timed_search(search)
    entries = matches.join(questions.select("question_id", "question"), "question_id")
    batch_id = log_table.append(
        entries.withColumns(
            {"latency_ms": lit(latency_ms), "retrieved_at": instant(run_time)}
        )
    )
    return log_table.read_stored([batch_id]).drop("batch_id")


def audit_retrieval(
    warehouse: Warehouse, questions: DataFrame, vectors: DataFrame, run_time: datetime
) -> DataFrame:
    """Run hybrid search on embedded questions and append an audit record for each, even if it has no results.

    Each record holds the ranked profiles, their scores and coherence, and the search latency for
    the whole batch of questions. Returns the records for this run.
    """
    matches, latency_ms = _run_timed_search(
        lambda: hybrid.rank_filtered_profiles(questions, vectors, warehouse.core.read())
    )
    sorted_matches = sort_array(collect_list(struct("place", "profile_id", "score")))
    results = matches.groupBy("question_id").agg(
        sorted_matches.alias("results"),
        F.max("score").alias("best_score"),
        avg("score").alias("mean_score"),
    )
    coherence_scores = coherence(vectors.join(matches, "profile_id"), "question_id")
    records = questions.join(results, "question_id", "left").join(
        coherence_scores, "question_id", "left"
    )
    audit_columns = {
        "result_count": zeroifnull(array_size("results")),
        "profile_ids": coalesce("results.profile_id", array()),
        "scores": coalesce("results.score", array()),
        "latency_ms": lit(latency_ms),
        "logged_at": instant(run_time),
    }
    audit_table = warehouse.table(RETRIEVAL_AUDIT)
    return audit_table.read_stored(
        [audit_table.append(records.withColumns(audit_columns))]
    ).drop("batch_id")


def _run_timed_search(search: Callable[[], DataFrame]) -> tuple[DataFrame, float]:
    """Run a search and return its materialized results and elapsed time in milliseconds."""
    start = time.perf_counter()
    return materialize(search(), "results"), 1_000 * (time.perf_counter() - start)


def _build_passage_rows(
    stored_profiles: DataFrame, lines: DataFrame, encoder: TextEncoder
) -> DataFrame:
    """Build index rows for profile summaries (reusing their embeddings) and each customer's products in ``lines``."""
    summaries = stored_profiles.selectExpr(
        *ENTITY_KEY_COLUMNS, "'summary' AS passage", "summary AS context", "embedding"
    )
    purchase_passages = profiles.describe_buying_habits(lines).select(
        lit(profiles.CUSTOMER).alias("kind"),
        col("customer_id").alias("entity_key"),
        "passage",
        "context",
    )
    embedded_passages = with_embeddings(
        purchase_passages, "context", encoder, pack=True
    )
    return summaries.withColumn(
        "embedding", pack_vector_column("embedding")
    ).unionByName(embedded_passages)
