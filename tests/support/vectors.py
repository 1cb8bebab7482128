"""Brute-force reference implementation of similarity search."""

from collections import defaultdict

import numpy as np

from tests.support.frames import create_df, collect_records, values
from tillhouse.schemas import PROFILE_VECTORS


def create_profile_vectors_df(spark, embeddings):
    rows = (
        {
            "profile_id": id_,
            "kind": "customer",
            "entity_key": str(id_),
            "embedding": embedding,
        }
        for id_, embedding in enumerate(embeddings)
    )
    return create_df(spark, PROFILE_VECTORS, rows)


def make_clustered_vectors(count, n_clusters, dim, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, dim))
    return (
        centroids[rng.integers(n_clusters, size=count)]
        + rng.normal(0, 0.3, (count, dim))
    ).tolist()


def unit_vectors(table, key):
    """Return L2-normalized embeddings by key, skipping null, empty, zero and non-finite vectors."""
    vectors = {
        row[key]: np.array(row["embedding"] or [], float)
        for row in collect_records(table)
    }
    return {
        id_: v / np.linalg.norm(v)
        for id_, v in vectors.items()
        if np.isfinite(v).all() and v.any()
    }


def brute_force_scores(queries, candidates):
    """Yield each query ID with the IDs and cosine similarities of all candidates of the same dimension."""
    for dim in {len(vector) for vector in queries.values()}:
        ids = np.array(
            [id_ for id_, vector in candidates.items() if len(vector) == dim]
        )
        matrix = np.array([candidates[id_] for id_ in ids]).reshape(-1, dim)
        yield from (
            (id_, ids, matrix @ vector)
            for id_, vector in queries.items()
            if len(vector) == dim
        )


def recall(result, queries, candidates, count):
    """Return recall against the exact top ``count`` neighbours, asserting that scores and ordering are correct."""
    neighbours_by_query = defaultdict(list)
    for id_, rank, neighbour, score in values(result):
        neighbours_by_query[id_].append((-score, neighbour))
        assert rank == len(neighbours_by_query[id_]) <= count
    n_hits = n_expected = 0
    for id_, ids, scores in brute_force_scores(queries, candidates):
        if queries is candidates:
            ids, scores = ids[ids != id_], scores[ids != id_]
        top_scores, retrieved = np.sort(scores)[-count:], neighbours_by_query.pop(
            id_, []
        )
        assert retrieved == sorted(set(retrieved))
        assert all(
            abs(scores[ids == neighbour].item() + score) < 1e-6
            for score, neighbour in retrieved
        )
        n_hits += sum(-score >= top_scores[0] - 1e-6 for score, _ in retrieved)
        n_expected += len(top_scores)
    assert not neighbours_by_query
    return n_hits / n_expected
