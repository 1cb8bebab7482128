from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count_if, lit

from tests.llm import brute_force
from tests.llm.corpora import collect_rows
from tillhouse.llm.embedding_dedup import embedding_groups
from tillhouse.llm.linking import find_skewed_buckets, salt_into_tiles


def _create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.mark.parametrize(
    "dimensions, min_cosine, block_dimensions, cell_rows",
    [(64, 0.9, 16, 8_192), (24, 0.9, 8, 40), (6, 0.97, 3, 20)],
)
def test_edges_near_cosine_threshold_match_brute_force(
    spark, dimensions, min_cosine, block_dimensions, cell_rows
):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(40, dimensions))[
        np.maximum(rng.integers(-20, 40, 500), 0)
    ]
    vectors = centroids + rng.normal(0, np.sqrt(1 / min_cosine - 1), centroids.shape)
    vectors = np.concatenate(
        [
            vectors,
            vectors[:30],
            7 * vectors[:30],
            vectors[0] + rng.normal(0, 1e-3, (150, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result_df = embedding_groups(
        _create_embeddings_df(spark, zip(ids, vectors)),
        min_cosine,
        block_dimensions,
        cell_rows,
    )
    assert collect_rows(result_df) == Counter(
        brute_force.cosine_groups(ids, vectors, min_cosine)
    )


def test_salting_splits_skewed_bucket_and_covers_each_pair_once(spark):
    members_df = spark.range(900).selectExpr(
        "id AS node", "if(id < 3, id, -1) AS cell", "id % 3 = 0 AS is_host"
    )
    salted_df = salt_into_tiles(
        members_df,
        find_skewed_buckets(members_df, 1, ["cell"], hosts=50, probes=100),
        ["cell"],
    )
    sizes = np.array(
        salted_df.groupBy("cell", "tile")
        .agg(count_if("is_host"), count_if("is_probe"))
        .collect()
    )[:, 2:]
    assert sizes.prod(axis=1).sum() == 1 + 299 * 897
    assert sizes.max() < 150


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [0.0, 1.0]),
        (23, [0.0, 1.0]),
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *valid_rows,
        (None, [0.0, 2.0]),
        (None, [-1.0]),
        (None, None),
    ]
    embeddings_df = _create_embeddings_df(spark, rows).withColumns(
        {name: lit(0) for name in ("node", "cell", "kept", "n_links")}
    )
    assert collect_rows(embedding_groups(embeddings_df)) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(14), 22]),
            *[(20, 1, 20, True), (21, 1, 20, False)],
            *[(23, 2, 23, True), (23, 2, 23, True), (None, 2, 23, False)],
            *[(None, 0, None, False)] * 2,
        ]
    )
    assert not collect_rows(embedding_groups(_create_embeddings_df(spark, [])))
