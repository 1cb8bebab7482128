"""Pipeline that turns raw documents into packed training sequences using the ``tillhouse.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last returns documents. Null texts, null ids, duplicate rows, empty tables and extra
columns are handled as documented by each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillhouse.llm import secret_scan
from tillhouse.llm.datasets import read_table
from tillhouse.llm.packing import tokenize_and_chunk, pack_pieces
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.suffix_dedup import cut_repeated_text
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.runtime import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or empty text) or the cutoffs certified on ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Group SimHash fingerprints within Hamming distance 3 and keep the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_array_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and 50-word passages seen in earlier documents. Emptied rows are kept."""
    return cut_repeated_text(docs, min_bytes=400, passage_words=50)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and random-looking tokens with a placeholder. No rows are dropped."""
    return secret_scan.redact_secrets(
        docs, secret_scan.train_secret_model(secret_scan.bootstrap_samples(docs))
    )


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ``ids``, their checksum and its position in a sequence."""
    pieces = tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("suffix_array_dedup", suffix_array_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
