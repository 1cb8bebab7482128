"""Force the code paths for large or skewed data to run on small datasets."""

from itertools import accumulate, pairwise
from random import Random
from statistics import median_low

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from tests.support.frames import row_multiset, core, create_core_table, run_sql, values
from tillhouse.operators.baskets import products_bought_together
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.products import median_prices
from tillhouse.operators.ranking import running_totals
from tillhouse.queries.products import PRODUCTS_BOUGHT_TOGETHER_SQL
from tillhouse.queries.trial import read_core_lines
from tillhouse.runtime import session_settings

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
}


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def test_skewed_key_is_split_when_joining_facts_to_their_aggregates(spark, as_if_large):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 100) AS key"
    )
    joined_df = join_lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    totals_df = running_totals(spark.range(1_000), [desc("id")], {"total": col("id")})
    descending_ids = range(999, -1, -1)
    assert dict(values(totals_df, "id", "total")) == dict(
        zip(descending_ids, accumulate(descending_ids))
    )


def test_median_is_exact_across_price_buckets(spark, as_if_large):
    rng = Random(0)
    prices = {
        code: [rng.randrange(1, 50) * 1_000 for _ in range(code + 1)]
        for code in range(30)
    }
    lines = (
        {"stock_code": str(code), "unit_price": price}
        for code in prices
        for price in prices[code]
    )
    medians = dict(values(median_prices(core(spark, *lines))))
    assert medians == {str(code): median_low(prices[code]) for code in prices}


def test_connected_components_handles_chain_and_star_graphs_across_partitions(
    spark, as_if_large
):
    chain = Random(0).sample(range(60), 60)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (700, 700)]
    roots_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    )
    assert values(roots_df) == [(n, 0) for n in range(1, 60)] + [
        (n, 500) for n in (*range(501, 600), 999)
    ]


@pytest.mark.parametrize(
    "limits",
    [{"block_work": 30}, {"giant_size": 2}, {"block_work": 20, "giant_size": 5}],
)
def test_co_purchases_match_sql_with_skewed_products_and_oversized_baskets(
    spark, awkward_dir, as_if_large, limits
):
    result = products_bought_together(read_core_lines(spark, awkward_dir), **limits)
    assert row_multiset(result) == row_multiset(
        run_sql(awkward_dir, PRODUCTS_BOUGHT_TOGETHER_SQL)
    )


def test_co_purchases_match_sql_with_many_blocks_duplicate_baskets_and_bitmask_overflow(
    spark,
):
    rng = Random(0)
    sizes = [700] * 12 + [rng.randrange(2, 9) for _ in range(1_500)]
    baskets = [rng.sample(range(1_200), size) for size in sizes]
    lines = (
        {"invoice_no": str(invoice), "stock_code": str(code)}
        for invoice, basket in enumerate(baskets + baskets[-300:])
        for code in basket
    )
    clean_transactions = create_core_table(*lines)
    result = products_bought_together(
        spark.createDataFrame(clean_transactions), block_work=2_000, giant_size=600
    )
    with duckdb.connect() as connection:
        expected = connection.register("clean_transactions", clean_transactions).sql(
            PRODUCTS_BOUGHT_TOGETHER_SQL
        )
        assert row_multiset(result) == row_multiset(expected.to_arrow_table())


def test_oversized_baskets_are_counted_without_enumerating_pairs(spark):
    """Two invoices contain the same 30,000 products; each product also appears on a two-item invoice."""
    codes = range(10_000, 40_000)
    lines_df = spark.range(codes.start, codes.stop).selectExpr(
        "string(id) AS stock_code",
        "explode(array('giant', 'colossus', string(id div 2))) AS invoice_no",
        "1 AS quantity",
        "false AS is_cancellation",
    )
    expected = []
    for code in codes:
        lowest_tied_codes = [
            other for other in codes[:6] if other not in (code, code ^ 1)
        ][:4]
        expected.append((str(code), 1, str(code ^ 1), 3))
        expected += [
            (str(code), rank, str(other), 2)
            for rank, other in enumerate(lowest_tied_codes, 2)
        ]
    assert values(products_bought_together(lines_df).drop("confidence")) == expected
