"""Helpers for selecting document text and joining operator results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_lookup

# Document join key. The checksum distinguishes different texts when an id is null or duplicated.
KEY = ["doc_id", "checksum"]

# Bloom filter sizing: a false positive rate of about 4% and a broadcast size of at most 16 MB.
_KEYS_PER_FILTER_WORD = 8
_BITS_PER_KEY = 3
_MAX_FILTER_WORDS = 2**20


def sanitise_text(text: Column | str = "text") -> Column:
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``checksum``, a non-null ``text`` and any ``extra_columns``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id,
        F.hash("text").alias("checksum"),
        sanitise_text().alias("text"),
        *extra_columns,
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join documents to materialized findings, returning the structs ``doc`` and ``found`` (null if unmatched).

    Most documents have no finding, and a Bloom filter lets those skip the shuffle. If the filter would
    exceed its size limit, all documents are shuffled.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        F.hash("text").alias("checksum"),
        struct("*").alias("doc"),
    )
    keyed_findings = findings.select(*KEY, struct("*").alias("found"))
    n_words = findings.count() // _KEYS_PER_FILTER_WORD + 1
    if n_words > _MAX_FILTER_WORDS:
        return join_lookup(keyed_docs, keyed_findings, KEY, "left").select(
            "doc", "found"
        )

    word_index = pmod(xxhash64(*KEY), lit(n_words)).alias("word")
    bit_mask = expr(
        " | ".join(
            f"shiftleft(1L, hash(doc_id, checksum, {n}))" for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = broadcast(
        findings.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    docs_with_bits = keyed_docs.select("*", word_index).join(
        bloom_filter, "word", "left"
    )
    may_match = col("bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    joined = join_lookup(
        docs_with_bits.filter(may_match), keyed_findings, KEY, "left"
    ).select("doc", "found")
    return joined.unionByName(
        docs_with_bits.filter(~may_match).select("doc"), allowMissingColumns=True
    )


def columns_with_text(docs: DataFrame, text: Column) -> list[Column]:
    """Unpack the columns of ``docs`` from the ``doc`` struct, replacing ``text`` and updating ``n_chars`` if present."""
    text = when(col("doc.text").isNotNull(), text)
    columns = {name: col(f"doc.`{name.replace('`', '``')}`") for name in docs.columns}
    columns["text"] = text
    if "n_chars" in columns:
        columns["n_chars"] = length(text).cast("long")
    return [column.alias(name) for name, column in columns.items()]


def sample_doc_ids(rows: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` narrow rows by ``doc_id`` hash, with a broadcast hint."""
    return broadcast(rows.orderBy(xxhash64("doc_id"), "doc_id").limit(limit))
