"""Near-duplicate detection using SimHash fingerprints joined on Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, isnull, lit, xxhash64

from tillhouse.llm import golay
from tillhouse.llm.blocks import run_starts, split_text_batches
from tillhouse.llm.documents import KEY, select_texts, join_findings
from tillhouse.llm.linking import (
    find_skewed_buckets,
    salt_into_tiles,
    sample_for_skew,
    with_component_ids,
)
from tillhouse.operators.components import union_components
from tillhouse.operators.joins import join_lookup
from tillhouse.runtime import materialize

_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2_048,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its cluster.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half the text's shingles,
    after ASCII lowercasing. Clusters are the connected components of fingerprints within Hamming
    distance ``max_distance``, with no false negatives. Identical fingerprints are searched only once,
    and skewed keys with more than about ``tile_rows`` fingerprints are split across tasks.

    Text shorter than a shingle counts as one shingle. Null or blank text has fingerprint 0 and is
    matched normally. Duplicate rows get the same result. A row with a null id can connect other rows
    but never labels a cluster, so ``component_id`` is null only if every id in the cluster is null.
    """
    fingerprints, components = _cluster_documents(
        docs, shingle_words, max_distance, tile_rows
    )
    return join_lookup(fingerprints, components, ["node"]).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2_048,
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` cluster: the one with the minimum id, even if duplicated."""
    fingerprints, components = _cluster_documents(
        docs, shingle_words, max_distance, tile_rows
    )
    min_id_docs = join_lookup(fingerprints, components, ["node"]).filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    representatives = min_id_docs.groupBy("root", "doc_id").agg(
        F.min("checksum").alias("checksum")
    )
    dedup_status = join_lookup(fingerprints, representatives, KEY, "left").groupBy(KEY)
    dedup_status = dedup_status.agg(
        count("*").alias("copies"), bool_or(isnotnull("root")).alias("stays")
    )
    duplicates = materialize(dedup_status.filter("copies > 1 OR NOT stays"), "surplus")

    joined_df = join_findings(docs, duplicates)
    deduped_df = joined_df.filter(isnull("found")).select("doc")
    if not duplicates.filter("stays").isEmpty():
        deduped_df = deduped_df.union(
            joined_df.filter("found.stays").dropDuplicates(["found"]).select("doc")
        )
    return deduped_df.select("doc.*")


def find_fingerprint_edges(
    nodes: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges over the distinct ``node`` fingerprints that give the same components as all matching pairs."""
    if not 0 <= max_distance <= golay.MAX_ERRORS:
        raise ValueError(f"max_distance must be between 0 and {golay.MAX_ERRORS}")

    def with_bucket_keys(df: DataFrame) -> DataFrame:
        return golay.with_fuzzy_keys(
            df.select("node", lit(True).alias("is_host")), "node"
        )

    sample, weight = sample_for_skew(nodes, tile_rows)
    skewed_buckets = find_skewed_buckets(
        with_bucket_keys(sample), weight, ["key"], tile_rows, tile_rows
    )
    salted_df = salt_into_tiles(
        with_bucket_keys(nodes), skewed_buckets, ["key"]
    ).select(xxhash64("key", "tile").alias("key"), "node")
    sorted_df = salted_df.repartition("key").sortWithinPartitions("key")
    return sorted_df.mapInArrow(
        partial(_verify_buckets, max_distance=max_distance), "node long, root long"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint as ``node``, and each node's ``root`` and ``component_id``."""
    compute_fingerprints = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = materialize(
        select_texts(docs).mapInArrow(
            compute_fingerprints, "doc_id long, checksum int, node long"
        ),
        "simhash",
    )
    # Key generation expands the row count about 50x, so repartition the nodes to match the input parallelism.
    distinct_nodes = fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    nodes = materialize(
        distinct_nodes.repartition(max(len(fingerprints.inputFiles()), 1)),
        "fingerprints",
    )
    components = with_component_ids(
        nodes, find_fingerprint_edges(nodes, max_distance, tile_rows)
    )
    return fingerprints, components.drop("first_id")


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        yield batch.select(KEY).append_column(
            "node", pa.array(fingerprints, pa.int64())
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SHINGLE_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _verify_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidates sorted by key, buffering each batch's last bucket since it may continue in the next."""
    keys = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        keys = np.append(keys, batch["key"])
        fingerprints = np.append(fingerprints, batch["node"])
        last_bucket_start = np.searchsorted(keys, keys[-1])
        yield _find_spanning_edges(
            keys[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        keys = keys[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _find_spanning_edges(keys, fingerprints, max_distance)


def _find_spanning_edges(
    keys: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare the fingerprints in each bucket and return at most one edge per fingerprint."""
    bucket_sizes = np.diff(run_starts(keys), append=len(keys))
    bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    order = np.argsort(bucket_sizes, kind="stable")[
        np.count_nonzero(bucket_sizes == 1) :
    ]
    bucket_sizes = bucket_sizes[order]
    bits = fingerprints[order].view(np.uint64)
    nodes, node_indices = np.unique(fingerprints[order], return_inverse=True)
    roots = np.arange(len(nodes))
    for offset in range(1, bucket_sizes.max(initial=0)):
        start = np.searchsorted(bucket_sizes, offset, "right")
        matches = start + np.flatnonzero(
            np.bitwise_count(bits[start:-offset] ^ bits[start + offset :])
            <= max_distance
        )
        roots = union_components(
            roots, node_indices[matches], node_indices[matches + offset]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})
