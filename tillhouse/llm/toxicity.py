"""Toxicity scoring with a k-nearest-neighbours classifier over TF-IDF cosine similarity.

A few abusive words determine a label, and a cosine over all words would dilute their signal, so
vectors include only terms that discriminate between the classes. Document frequencies come from
the whole corpus. Neighbour votes are distance-weighted, then calibrated into probabilities on a
holdout set that is excluded from both the vocabulary and the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.block_max import BlockMaxIndex
from tillhouse.llm.blocks import (
    lists_by_row,
    run_starts,
    split_text_batches,
    with_columns,
)
from tillhouse.llm.documents import KEY, sample_doc_ids, select_texts
from tillhouse.llm.terms import select_significant_terms, term_vectors
from tillhouse.runtime import materialize

# One in this many examples is held out for calibration.
_CALIBRATION_SHARE = 5
# A neighbour at distance d has weight 1 / (d^2 + _NEAR_SIMILARITY_THRESHOLD), minus that of an unrelated text.
_NEAR_SIMILARITY_THRESHOLD = 0.25
# Weight of the class prior (the toxic fraction) in every vote. The prior dominates when no neighbour is close.
_PRIOR_WEIGHT = 1.0
_SHINGLE_WORDS = 5
_MINHASH_MULTIPLIERS = np.array(
    [1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64
)
_NEIGHBOURS_SCHEMA = "array<struct<doc_id: long, toxic: int, cosine: double>>"


@dataclass(frozen=True)
class ClassifierLimits:
    """Size limits for the classifier broadcast to every executor. The defaults allow about 100 MB."""

    max_examples: int = 50_000
    """Maximum size of the deterministic sample of labelled rows used for training."""
    max_terms: int = 20_000
    max_postings: int = 3_000_000
    """Maximum postings in the index. Examples are added in sample order up to this limit."""


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    false_discovery_rate: float = 0.05,
    limits: ClassifierLimits = ClassifierLimits(),
) -> DataFrame:
    """Return each row's ``doc_id``, its toxicity probability as ``score``, and the supporting evidence.

    ``terms`` lists the vocabulary terms in the text, most significant first. ``neighbours`` lists its
    exact nearest examples, closest first, each with ``doc_id``, ``toxic`` and ``cosine``.
    Ties between examples are broken deterministically. A score depends only on the text.

    ``labels`` has a ``doc_id`` and a ``toxic`` of 0 or 1; null labels are ignored, and a document
    with conflicting labels counts as toxic. Near-duplicate examples count once. A text without
    any significant term, such as a null or empty one, has no neighbours and gets the observed rate
    for such texts. If there are no examples, all scores are 0. Rows with null or duplicate ids
    are scored like any other.
    """
    documents = select_texts(docs)
    examples = _deduplicate_examples(documents, labels, limits.max_examples)
    is_holdout = pmod(F.hash("doc_id"), lit(_CALIBRATION_SHARE)) == 0
    compute_votes = partial(
        _compute_knn_votes,
        neighbours=neighbours,
        false_discovery_rate=false_discovery_rate,
        limits=limits,
    )

    holdout = compute_votes(examples.drop("label"), examples.filter(~is_holdout)).join(
        examples.filter(is_holdout), "doc_id"
    )
    score = col("vote")
    if coefs := _fit_sigmoid(
        *map(np.asarray, holdout.select("vote", "label").toArrow().columns)
    ):
        score = 1 / (1 + exp(-(coefs[0] * score + coefs[1])))
    return compute_votes(documents, examples).select(
        "doc_id", score.alias("score"), "terms", "neighbours"
    )


def _compute_knn_votes(
    documents: DataFrame,
    examples: DataFrame,
    neighbours: int,
    false_discovery_rate: float,
    limits: ClassifierLimits,
) -> DataFrame:
    """Compute each document's k-NN ``vote`` and evidence. ``examples`` is a labelled subset of ``documents``."""
    vocabulary = select_significant_terms(
        examples, limits.max_terms, false_discovery_rate
    )
    vectors = materialize(term_vectors(documents, vocabulary), "term-vectors")
    example_vectors = materialize(
        vectors.join(broadcast(examples.drop("text")), KEY).dropDuplicates(KEY),
        "voters",
    )
    model = _build_index(
        example_vectors, _compute_idf(vectors, len(vocabulary)), limits.max_postings
    )
    search = partial(
        _search_neighbours,
        model=documents.sparkSession.sparkContext.broadcast(model),
        count=neighbours,
    )
    votes = vectors.mapInArrow(
        search,
        f"{vectors.schema.toDDL()}, vote double, neighbours {_NEIGHBOURS_SCHEMA}",
    )
    term_lookup = split(lit(" ".join(vocabulary)), " ")
    return votes.withColumn(
        "terms", transform("terms", lambda term_id: term_lookup[term_id])
    )


def _deduplicate_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled texts and drop near-duplicates, which would inflate term significance."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
        .dropna()
    )
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = documents.join(sample_doc_ids(matched_labels, limit), "doc_id")
    # Pick one text deterministically when several share an id.
    sample = sample.groupBy("doc_id").agg(
        F.min(struct("checksum", "label", "text")).alias("example")
    )
    sample = materialize(sample.select("doc_id", "example.*"), "examples")

    signatures = sample.mapInArrow(
        _compute_minhashes, "doc_id long, label int, signature long"
    )
    min_doc_ids = signatures.groupBy("signature", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    canonical_ids = (
        min_doc_ids.groupBy("doc_id")
        .count()
        .filter(col("count") == len(_MINHASH_MULTIPLIERS))
    )
    return sample.join(
        broadcast(materialize(canonical_ids.select("doc_id"), "originals")), "doc_id"
    )


def _compute_minhashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_signature(text: bytes) -> np.ndarray:
        words = text.lower().split() or [b""]
        shingles = zip(
            *(words[start:] for start in range(min(_SHINGLE_WORDS, len(words))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64
        )
        return np.outer(_MINHASH_MULTIPLIERS, hashes).min(axis=1)

    for batch in split_text_batches(batches):
        minhashes = np.concatenate(
            [
                compute_signature(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
        )
        rows = np.repeat(np.arange(len(batch)), len(_MINHASH_MULTIPLIERS))
        yield with_columns(
            batch.select(["doc_id", "label"]).take(rows),
            signature=minhashes.view(np.int64),
        )


def _compute_idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    doc_freqs = np.zeros(n_terms)
    for term, count in (
        vectors.select(explode("terms").alias("term")).groupBy("term").count().collect()
    ):
        doc_freqs[term] = count
    return 1 + np.log((1 + vectors.count()) / (1 + doc_freqs))


def _normalized_tfidf_weights(
    vectors: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors in sparse COO form: rows, terms and weights."""
    rows = np.repeat(
        np.arange(len(vectors)), np.asarray(pc.list_value_length(vectors["terms"]))
    )
    terms, counts = (
        np.asarray(pc.list_flatten(vectors[name])) for name in ("terms", "counts")
    )
    weights = (1 + np.log(counts)) * idf[terms]
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _build_index(examples: DataFrame, idf: np.ndarray, max_postings: int) -> dict:
    """Build the search index and its metadata as plain arrays that can be broadcast."""
    ranked = examples.withColumn("order", xxhash64("doc_id"))
    sizes = (
        ranked.select("order", "label", size("terms").alias("size"))
        .toArrow()
        .sort_by("order")
    )
    overflow_keys = np.asarray(sizes["order"])[np.cumsum(sizes["size"]) > max_postings]
    within_limit = (
        col("order") < int(overflow_keys[0]) if len(overflow_keys) else lit(True)
    )
    indexed = (
        ranked.filter(within_limit & (size("terms") > 0)).toArrow().sort_by("order")
    )

    # Order examples by their highest-weighted term so that similar ones share blocks, which tightens the bounds.
    rows, terms, weights = _normalized_tfidf_weights(indexed, idf)
    top_terms = terms[np.lexsort((-weights, rows))[run_starts(rows)]]
    order = np.argsort(top_terms, kind="stable")
    return {
        "index": tuple(
            BlockMaxIndex.build(np.argsort(order)[rows], terms, weights, len(idf))
        ),
        "doc_ids": np.asarray(indexed["doc_id"])[order],
        "labels": np.asarray(indexed["label"])[order],
        "idf": idf,
        "prior": np.asarray(sizes["label"]).sum() / max(len(sizes), 1),
    }


def _search_neighbours(
    batches: Iterator[pa.RecordBatch], model: Broadcast, count: int
) -> Iterator[pa.RecordBatch]:
    fitted = model.value
    index = BlockMaxIndex(*fitted["index"])
    for batch in batches:
        rows, terms, weights = _normalized_tfidf_weights(batch, fitted["idf"])
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        nearest = np.zeros((len(batch), count), np.int64)
        cosines = np.zeros((len(batch), count))
        for row in np.flatnonzero(np.diff(offsets)):
            entries = slice(offsets[row], offsets[row + 1])
            matches, match_cosines = index.nearest(
                terms[entries], weights[entries], count
            )
            nearest[row, : len(matches)], cosines[row, : len(matches)] = (
                matches,
                match_cosines,
            )

        match_indices = np.nonzero(cosines)
        nearest = nearest[match_indices]
        cosines = cosines[match_indices]
        rows = match_indices[0]
        labels = fitted["labels"][nearest]
        vote_weights = 1 / (2 - 2 * cosines + _NEAR_SIMILARITY_THRESHOLD) - 1 / (
            2 + _NEAR_SIMILARITY_THRESHOLD
        )
        toxic_weights = (
            np.bincount(rows, vote_weights * labels, len(batch))
            + _PRIOR_WEIGHT * fitted["prior"]
        )
        votes = toxic_weights / (
            np.bincount(rows, vote_weights, len(batch)) + _PRIOR_WEIGHT
        )

        evidence = pa.record_batch(
            {"doc_id": fitted["doc_ids"][nearest], "toxic": labels, "cosine": cosines}
        )
        yield with_columns(
            batch,
            vote=votes,
            neighbours=lists_by_row(rows, evidence.to_struct_array(), len(batch)),
        )


def _fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float] | None:
    """Fit Platt scaling and return its slope and intercept, or None if the votes aren't predictive."""
    positives = np.count_nonzero(labels)
    negatives = np.count_nonzero(labels == 0)
    if not positives or not negatives or votes.min() == votes.max():
        return None
    order = np.lexsort((labels, votes))
    targets = np.where(
        labels[order], (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([votes[order], np.ones(len(votes))])

    def log_loss(coefs: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs)).sum()

    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probs = np.exp(-np.logaddexp(0, -inputs @ coefs))
        step = np.linalg.lstsq(
            inputs.T * (probs * (1 - probs)) @ inputs, inputs.T @ (targets - probs)
        )[0]
        while log_loss(coefs + step) >= log_loss(coefs) and np.abs(step).max() > 1e-9:
            step /= 2
        coefs += step
    return (float(coefs[0]), float(coefs[1])) if coefs[0] > 0 else None
