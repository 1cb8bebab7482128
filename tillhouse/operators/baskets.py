"""Market basket analysis: exact product co-occurrence counts for baskets of any size.

A self-join on the invoice would emit every pair in every basket. Four optimizations avoid that:

* Baskets are shuffled as integer arrays, and identical baskets are deduplicated into one weighted row.
* Products are partitioned into blocks of bounded cost. A task receives the baskets for one block,
  counts each product's co-occurrences in memory, and returns only its top partners.
* Hot products, which are too costly for one task, are counted with a regular aggregation instead.
* The largest baskets are never expanded. Each is one bit in a per-product bitmask, and the number
  that a pair shares is the popcount of the AND of its masks. The cost stays linear even for an
  invoice with a third of all lines.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    getbit,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.lines import is_sale
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals, top_n_per_group
from tillhouse.runtime import materialize

MIN_SHARED_INVOICES = 2
# Approximate cost per block, where a product's cost is the total size of its baskets.
TARGET_BLOCK_COST = 4_000_000
# Baskets are split into slices of about this many items so that row size doesn't grow with invoice size.
SLICE_SIZE = 512
# The largest baskets above this size are encoded in bitmasks. Any beyond the limit are counted like small ones.
LARGE_BASKET_SIZE = 2_000
MAX_LARGE_BASKETS = 10

_MASK_BITS = 2**MAX_LARGE_BASKETS - 1
_PAIR_SCHEMA = "item bigint, other bigint, shared_invoices bigint"


def products_bought_together(
    lines: DataFrame,
    count: int = 5,
    block_work: int = TARGET_BLOCK_COST,
    giant_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return each product's top ``count`` co-purchased products, requiring at least two shared invoices.

    ``confidence`` is the fraction of the product's baskets that also contain the other product.
    """
    items = _get_basket_items(lines)
    items = items.withColumn("bit", _large_basket_bit(items, giant_size))
    in_regular_basket = col("bit") == 0
    products = items.groupBy("stock_code").agg(
        F.count("*").alias("baskets"),
        bit_or("bit").alias("mask"),
        F.sum(when(in_regular_basket, col("size")).otherwise(0)).alias("work"),
    )
    products = _assign_item_ids(
        products.filter(col("baskets") >= MIN_SHARED_INVOICES), block_work
    )
    in_large_baskets = bit_count(_large_basket_mask("item")) >= MIN_SHARED_INVOICES
    non_hot_cost, has_hot_items, has_large_basket_items = products.agg(
        F.sum(when(~_is_hot_item(col("item")), col("work"))),
        bool_or(_is_hot_item(col("item"))),
        bool_or(in_large_baskets),
    ).first()
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil((non_hot_cost or 0) / block_work))

    basket_items = join_lookup(
        items.filter(in_regular_basket & (col("size") > 1)), products, ["stock_code"]
    )
    baskets = _build_weighted_baskets(basket_items)
    pairs = _count_pairs_by_block(baskets, n_blocks, count)
    if has_hot_items:
        pairs = pairs.union(_count_pairs_by_aggregation(baskets))
    if has_large_basket_items:
        pairs = pairs.union(
            _count_pairs_by_mask(products.filter(in_large_baskets), count)
        )
        pairs = pairs.groupBy("item", "other").agg(
            F.max("shared_invoices").alias("shared_invoices")
        )
    pair_count = col("shared_invoices")
    frequent_pairs = pairs.filter(
        (pair_count >= MIN_SHARED_INVOICES) & (col("item") != col("other"))
    )
    top_pairs = top_n_per_group(
        frequent_pairs, "item", [pair_count.desc(), "other"], count
    ).join(products, "item")
    other_codes = products.select(
        col("item").alias("other"), col("stock_code").alias("other_code")
    )
    confidence = (pair_count / col("baskets")).alias("confidence")
    return join_lookup(top_pairs, other_codes, ["other"]).select(
        "stock_code", "place", "other_code", pair_count, confidence
    )


def _get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct products sold on each invoice, with the basket size in ``size``."""
    items = lines.filter(is_sale()).select("invoice_no", "stock_code").distinct()
    sizes = items.groupBy("invoice_no").agg(F.count("*").alias("size"))
    return materialize(join_lookup(items, sizes, ["invoice_no"]), "basket-items")


def _large_basket_bit(items: DataFrame, giant_size: int) -> Column:
    """Return the mask bit for an item's basket, or 0 if it isn't one of the largest baskets."""
    large_baskets = (
        items.filter(col("size") > giant_size).select("invoice_no", "size").distinct()
    )
    largest_baskets = large_baskets.orderBy(desc("size"), "invoice_no").take(
        MAX_LARGE_BASKETS
    )
    bits = (
        when(col("invoice_no") == basket.invoice_no, 1 << n)
        for n, basket in enumerate(largest_baskets)
    )
    return coalesce(*bits, lit(0))


def _assign_item_ids(products: DataFrame, block_work: int) -> DataFrame:
    """Add an ``item`` id that packs, from high to low bits, the stock code rank, hot flag and large-basket mask."""
    ranked = running_totals(
        materialize(products, "basket-products"), ["stock_code"], {"rank": lit(1)}
    )
    rank_with_flag = 2 * col("rank") + (col("work") > block_work).cast("int")
    item = (shiftleft(rank_with_flag, MAX_LARGE_BASKETS) + col("mask")).alias("item")
    return materialize(
        ranked.select("stock_code", "baskets", "work", item), "basket-products"
    )


def _large_basket_mask(item: str) -> Column:
    return col(item).bitwiseAND(_MASK_BITS)


def _is_hot_item(item: Column) -> Column:
    return getbit(item, lit(MAX_LARGE_BASKETS)) == 1


def _build_weighted_baskets(items: DataFrame) -> DataFrame:
    """Build ``anchors`` and ``partners`` arrays that co-occur in ``weight`` baskets, merging identical baskets."""
    n_slices = ceil(col("size") / SLICE_SIZE)
    slices = items.groupBy(
        "invoice_no", (n_slices > 1).alias("is_cut"), pmod(xxhash64("item"), n_slices)
    ).agg(sort_array(collect_list("item")).alias("partners"))
    merged = slices.groupBy(
        "partners", when(col("is_cut"), col("invoice_no")).alias("cut_invoice")
    )
    merged = materialize(merged.agg(F.count("*").alias("weight")), "baskets")
    unsliced = merged.filter(isnull("cut_invoice"))
    sliced = merged.filter(isnotnull("cut_invoice"))
    slice_pairs = join_lookup(
        sliced,
        sliced.select("cut_invoice", col("partners").alias("anchors")),
        ["cut_invoice"],
    )
    return (
        unsliced.withColumn("anchors", col("partners"))
        .unionByName(slice_pairs)
        .drop("cut_invoice")
    )


def _count_pairs_by_block(baskets: DataFrame, n_blocks: int, count: int) -> DataFrame:
    def get_block_id(item: Column) -> Column:
        return when(
            ~_is_hot_item(item), shiftright(item, MAX_LARGE_BASKETS + 1) % n_blocks
        ).cast("int")

    return (
        baskets.withColumn(
            "block",
            explode(array_compact(array_distinct(transform("anchors", get_block_id)))),
        )
        .withColumn(
            "anchors",
            F.filter("anchors", lambda item: get_block_id(item) == col("block")),
        )
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(lambda block: _top_partners_in_block(block, count), _PAIR_SCHEMA)
    )


def _top_partners_in_block(block: pa.Table, count: int) -> pa.Table:
    """Find the top ``count`` partners of each product in a block's ``anchors``, within a single task."""
    anchors = block["anchors"].combine_chunks()
    partners = block["partners"].combine_chunks()
    sizes = np.asarray(partners.value_lengths())
    weights = np.asarray(block["weight"])
    baskets = np.split(np.asarray(partners.flatten()), np.cumsum(sizes))
    occurrences = pa.table(
        {"anchor": anchors.flatten(), "row": anchors.value_parent_indices()}
    )
    rows_by_anchor = occurrences.group_by("anchor", use_threads=False).aggregate(
        [("row", "list")]
    )

    results = []
    for anchor, rows in zip(
        rows_by_anchor["anchor"].to_numpy(), rows_by_anchor["row_list"].to_numpy()
    ):
        partner_ids, inverse = np.unique(
            np.concatenate([baskets[row] for row in rows]), return_inverse=True
        )
        pair_counts = np.bincount(
            inverse, np.repeat(weights[rows], sizes[rows])
        ).astype(np.int64)
        pair_counts = np.where(
            partner_ids == anchor,
            0,
            pair_counts + np.bitwise_count(partner_ids & anchor & _MASK_BITS),
        )
        top_indices = np.argsort(-pair_counts, kind="stable")[:count]
        results.append(
            (
                np.full(len(top_indices), anchor),
                partner_ids[top_indices],
                pair_counts[top_indices],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["item", "other", "shared_invoices"]
    )


def _count_pairs_by_aggregation(baskets: DataFrame) -> DataFrame:
    return (
        baskets.withColumn("item", explode(F.filter("anchors", _is_hot_item)))
        .withColumn("other", explode("partners"))
        .groupBy("item", "other")
        .agg(
            (
                F.sum("weight")
                + bit_count(
                    _large_basket_mask("item").bitwiseAND(_large_basket_mask("other"))
                )
            ).alias("shared_invoices")
        )
    )


def _count_pairs_by_mask(products: DataFrame, count: int) -> DataFrame:
    """Find each product's top partners using only the largest baskets, to cover pairs that occur nowhere else.

    Products with the same mask tie, so only the lowest few item ids per mask are candidates. There
    are at most ``2 ** MAX_LARGE_BASKETS`` masks, which bounds the data collected and broadcast here.
    """
    item_masks = products.select("item", _large_basket_mask("item").alias("mask"))
    # Take one extra candidate because a product also matches itself.
    candidates = (
        top_n_per_group(item_masks, "mask", ["item"], count + 1)
        .toArrow()
        .sort_by("item")
    )
    candidate_masks = np.asarray(candidates["mask"])
    masks = np.unique(candidate_masks)
    pair_counts = np.bitwise_count(masks[:, None] & candidate_masks).astype(np.int8)
    top_indices = np.argsort(-pair_counts, axis=1, kind="stable")[:, : count + 1]
    top_partners = pa.table(
        {
            "mask": masks.repeat(top_indices.shape[1]),
            "other": candidates["item"].take(top_indices.ravel()),
            "shared_invoices": np.take_along_axis(pair_counts, top_indices, axis=1)
            .ravel()
            .astype(np.int64),
        }
    )
    return item_masks.join(
        broadcast(products.sparkSession.createDataFrame(top_partners)), "mask"
    ).drop("mask")
