"""Queries that run each operator with production settings on a data directory, plus DuckDB reference SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tillhouse.llm import secret_scan
from tillhouse.llm.datasets import read_table
from tillhouse.llm.embedding_dedup import embedding_groups
from tillhouse.llm.packing import tokenize_and_chunk, pack_pieces
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.sentence_pieces import encode_pieces
from tillhouse.llm.simhash import simhash_groups
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.llm.toxicity import score_toxicity

TOXICITY_THRESHOLD = 0.3
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2_048
PIECE_MODEL = "piece_bpe_32k.model"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. A quarter of the labels are ``held_out`` for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores_df = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms", "neighbours"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the cutoffs certified for its language."""
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "failed_rules",
        "false_rejection_bound",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of 0.9 or more."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v, sqrt(list_sum([x * x FOR x IN v])) AS size FROM embeddings
    WHERE list_count(v) = len(v) AND isfinite(size) AND size > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_sum([pair[1] * pair[2] FOR pair IN list_zip(a.v, b.v)]) / (a.size * b.size) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM (SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return byte counts and a hash of the remaining bytes."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group (Hamming distance at most 3)."""
    groups_df = simhash_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, whether they match SentencePiece's, and whether they decode to the text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "parity",
        "round_trip",
        "ids",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a hash of the regex-based ones."""
    docs = read_table(spark, data_dir, "documents")
    findings_df = secret_scan.scan_secrets(
        docs, secret_scan.train_secret_model(secret_scan.bootstrap_samples(docs))
    )
    regex_kinds = ("assign", "access", "hex")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in regex_kinds
        ),
        sha2(format_spans(filter_spans(*regex_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 2,048 tokens."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")
