from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_distinct, xxhash64

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    edge_case_documents,
    prose,
    collect_rows,
)
from tillhouse.llm.golay import with_fuzzy_keys
from tillhouse.llm.linking import with_component_ids
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_groups,
)


def _to_signed(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64).tolist()


def test_fingerprints_within_hamming_distance_three_share_a_key(spark):
    error_masks = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(64), weight)
    ]
    fingerprints_df = spark.createDataFrame(
        pa.table({"error": _to_signed(error_masks)})
    ).repartition(8)
    fingerprints_df = fingerprints_df.withColumn("print", xxhash64("error"))
    perturbed_df = fingerprints_df.withColumn(
        "print", col("print").bitwiseXOR(col("error"))
    )
    matched_df = with_fuzzy_keys(fingerprints_df, "print").join(
        with_fuzzy_keys(perturbed_df, "print"), ["error", "key"]
    )
    assert matched_df.select("error").distinct().count() == len(error_masks)


def test_unrelated_fingerprints_rarely_share_a_key(spark):
    keyed_df = with_fuzzy_keys(
        spark.range(5_000).select(xxhash64("id").alias("print")), "print"
    )
    n_keys, n_distinct_keys = keyed_df.agg(count("key"), count_distinct("key")).first()
    assert n_keys < 60 * 5_000 and n_keys - n_distinct_keys < 100


@pytest.mark.parametrize("max_distance, tile_rows", [(3, 2_048), (3, 16), (1, 16)])
def test_components_of_dense_cluster_and_long_chain_match_brute_force(
    spark, tiny_batches, max_distance, tile_rows
):
    rng = Random(0)
    fingerprints = [rng.getrandbits(64)]
    for _ in range(150):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4]))
            )
        )
    fingerprints = sorted(
        {
            *fingerprints,
            *(
                sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
                for _ in range(150)
            ),
        }
    )
    nodes_df = spark.createDataFrame(
        pa.table(
            {"node": _to_signed(fingerprints), "first_id": range(len(fingerprints))}
        )
    ).repartition(2)
    components_df = with_component_ids(
        nodes_df, find_fingerprint_edges(nodes_df, max_distance, tile_rows)
    )
    expected = brute_force.hamming_components(
        range(len(fingerprints)), fingerprints, max_distance
    )
    assert collect_rows(components_df, "first_id", "component_id") == Counter(
        enumerate(expected)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        make_near_duplicate(prose(n % 7, 400), n, edits=n % 4) for n in range(60)
    ] + ["A b", "a\tB", "É", "é", "x y z x y z"]
    fingerprints = [brute_force.simhash(text) for text in texts]
    component_ids = brute_force.hamming_components(range(len(texts)), fingerprints)
    docs = documents(spark, list(enumerate(texts)))
    assert collect_rows(simhash_groups(docs)) == Counter(
        zip(range(len(texts)), _to_signed(fingerprints), component_ids)
    )
    assert collect_rows(drop_near_duplicates(docs), "doc_id", "text") == Counter(
        {(min_id, texts[min_id]) for min_id in component_ids}
    )
    assert len(set(component_ids)) < len(set(fingerprints))


def test_handles_edge_cases_and_empty_input(spark):
    component_ids = [1, 1, 1, 4, 5, 6, 7, 8, 9, 9, 10, 10, None, *[-(2**63)] * 3]
    fingerprints = _to_signed([brute_force.simhash(text) for _, text in EDGE_CASE_ROWS])
    assert fingerprints[:3] == [0, 0, 0]
    assert collect_rows(simhash_groups(edge_case_documents(spark))) == Counter(
        zip((row[0] for row in EDGE_CASE_ROWS), fingerprints, component_ids)
    )
    assert not collect_rows(simhash_groups(documents(spark, [])))


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_fingerprint_edges(spark.range(0).toDF("node"), 4, 16)
