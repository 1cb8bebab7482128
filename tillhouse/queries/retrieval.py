"""Profile, embedding and similarity search queries for a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from tillhouse.functions.embeddings import TextEncoder
from tillhouse.functions.times import instant
from tillhouse.operators import hybrid, profiles, similarity, vector_tree
from tillhouse.operators.segments import segment_profiles
from tillhouse.plans.profile_store import OFFLINE_ENCODER, ProfileStore
from tillhouse.plans.retrieval import (
    audit_retrieval,
    refresh_knowledge_base,
    retrieve_context,
)
from tillhouse.queries.trial import (
    RUN_TIME,
    read_core_lines,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from tillhouse.runtime import create_scratch_dir
from tillhouse.sources.datasets import read_dataset
from tillhouse.sources.vector_index import read_index, write_index

NEW_LINES_SINCE = datetime(2023, 12, 1, tzinfo=timezone.utc)


def _read_profile_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "profile_vectors")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "questions")


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase metrics and a text summary for each customer."""
    return profiles.customer_profiles(read_core_lines(spark, data_dir))


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and cancellation metrics and a text summary for each product."""
    return profiles.product_profiles(read_core_lines(spark, data_dir))


def daily_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics and a text summary for each trading day."""
    return profiles.daily_narratives(read_core_lines(spark, data_dir)).drop(
        "line_count"
    )


def embed_profiles(
    spark: SparkSession, data_dir: str, encoder: TextEncoder = OFFLINE_ENCODER
) -> DataFrame:
    """Build a profile store and return every customer, product and day profile with its embedding."""
    store = ProfileStore(create_empty_warehouse(spark), encoder)
    store.rebuild(read_core_lines(spark, data_dir), RUN_TIME)
    return store.read().select("kind", "entity_key", "summary", "embedding")


def refresh_profile_store(
    spark: SparkSession,
    data_dir: str,
    since: datetime = NEW_LINES_SINCE,
    encoder: TextEncoder = OFFLINE_ENCODER,
) -> DataFrame:
    """Build a store from lines processed before ``since``, refresh it with the rest and return its profiles."""
    lines = read_core_lines(spark, data_dir)
    store = ProfileStore(create_empty_warehouse(spark), encoder)
    is_historical = isnull("processed_at") | (col("processed_at") < instant(since))
    store.rebuild(lines.filter(is_historical), since)
    store.refresh(lines, since, RUN_TIME)
    change_kind = (
        when(col("created_at") == instant(RUN_TIME), "inserted")
        .when(col("refreshed_at") == instant(RUN_TIME), "updated")
        .otherwise("kept")
    )
    return store.read().select(
        "kind",
        "entity_key",
        change_kind.alias("change_kind"),
        "line_count",
        "net_amount",
        "summary",
    )


_SCORED_PAIRS_SQL = """
WITH asked AS (
    SELECT *, embedding::DOUBLE[] AS v, sqrt(list_sum([x * x FOR x IN v])) AS size FROM questions
    WHERE list_count(v) = len(v) AND isfinite(size) AND size > 0
), offered AS (
    SELECT *, embedding::DOUBLE[] AS v, sqrt(list_sum([x * x FOR x IN v])) AS size
    FROM profile_vectors WHERE list_count(v) = len(v) AND isfinite(size) AND size > 0
)
SELECT question_id, profile_id, offered.kind, entity_key,
       list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.v, offered.v)])
           / asked.size / offered.size AS score
FROM asked JOIN offered ON len(asked.v) = len(offered.v)
"""
_PLACE_SQL = """
row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, profile_id)::INT AS place
"""


def cosine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 stored profiles for each question by cosine similarity."""
    return similarity.cosine_top_k(
        _read_questions(spark, data_dir).select("question_id", "embedding"),
        _read_profile_vectors(spark, data_dir).select("profile_id", "embedding"),
    )


COSINE_TOP_K_SQL = f"""
SELECT question_id, {_PLACE_SQL}, profile_id, score FROM ({_SCORED_PAIRS_SQL}) QUALIFY place <= 10
"""


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar profiles with transactions in each question's country and date range."""
    return hybrid.hybrid_search(
        _read_questions(spark, data_dir),
        _read_profile_vectors(spark, data_dir),
        read_core_lines(spark, data_dir),
    )


HYBRID_SEARCH_SQL = f"""
WITH lines AS (
    SELECT 'customer' AS kind, customer_id AS entity_key, * FROM clean_transactions
    UNION ALL SELECT 'product', stock_code, * FROM clean_transactions
), fitting AS (
    SELECT question_id, lines.kind, entity_key, count(*) AS line_count,
           coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS net_amount
    FROM questions JOIN lines
        ON (questions.kind IS NULL OR questions.kind = lines.kind)
        AND (questions.country IS NULL OR questions.country = lines.country)
        AND (from_date IS NULL OR transaction_timestamp::DATE >= from_date)
        AND (until_date IS NULL OR transaction_timestamp::DATE <= until_date)
    GROUP BY ALL
)
SELECT question_id, {_PLACE_SQL}, profile_id, kind, entity_key, score, line_count, net_amount
FROM ({_SCORED_PAIRS_SQL}) JOIN fitting USING (question_id, kind, entity_key) QUALIFY place <= 10
"""


def approx_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a vector index, then return the approximate top 10 profiles for each question."""
    index_dir = create_scratch_dir(spark, "index")
    write_index(
        vector_tree.build_tree(_read_profile_vectors(spark, data_dir)), index_dir
    )
    return vector_tree.search_tree(
        read_index(spark, index_dir), _read_questions(spark, data_dir)
    )


def similar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's 5 approximate nearest neighbours (lookalike customers and substitute products)."""
    return vector_tree.similar_profiles(_read_profile_vectors(spark, data_dir))


def semantic_question_search(
    spark: SparkSession, data_dir: str, encoder: TextEncoder = OFFLINE_ENCODER
) -> DataFrame:
    """Run filtered semantic search and return the logged top 5 profiles per question, with scores and latency."""
    warehouse = create_seeded_warehouse(spark, data_dir, "clean_transactions")
    refresh_knowledge_base(warehouse, RUN_TIME, encoder)
    return retrieve_context(
        warehouse, _read_questions(spark, data_dir), RUN_TIME, encoder
    )


def retrieval_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's hybrid search audit record: results, score statistics, coherence and latency."""
    warehouse = create_seeded_warehouse(spark, data_dir, "clean_transactions")
    return audit_retrieval(
        warehouse,
        _read_questions(spark, data_dir),
        _read_profile_vectors(spark, data_dir),
        RUN_TIME,
    ).drop("scores")


def cluster_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into 12 behavioural segments using their profile embeddings."""
    customer_vectors = _read_profile_vectors(spark, data_dir).filter(
        col("kind") == profiles.CUSTOMER
    )
    return segment_profiles(customer_vectors.drop("kind"))
