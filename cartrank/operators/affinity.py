"""Basket construction and item-to-item co-purchase affinity."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    flatten,
    posexplode,
    sort_array,
    xxhash64,
)

from cartrank.functions.blocks import (
    coalesce_batches,
    lengths,
    collect_batch_lists,
    to_ragged_lists,
)
from cartrank.functions.clock import timestamp_literal
from cartrank.functions.frames import repartition_for_compute
from cartrank.operators.as_of import Cutoffs, explode_by_cutoff, get_first_purchases
from cartrank.operators.ordering import top_n_per_group
from cartrank.operators.skew import repartition_groups

# An invoice is a basket only if its distinct item count is in this range; larger ones are wholesale restocking.
MIN_BASKET_ITEMS = 2
MAX_BASKET_ITEMS = 50
# A task that deduplicates invoice items holds two hash tables, each with an entry for nearly every invoice line.
_ITEM_TABLES = 2
# Stored invoice items compress so well that their lists need about this many times more memory than typical rows.
_LIST_GROWTH = 4


def invoice_items(purchases: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Return each invoice's distinct items, with the earliest ``invoice_date`` of each."""
    lines = repartition_groups(purchases, "invoice_no", "stock_code", _ITEM_TABLES)
    return get_first_purchases(
        lines, ["invoice_no", "stock_code", "part"], cutoffs
    ).drop("part")


def baskets(lines: DataFrame, cutoffs: Cutoffs, *aggs: Column) -> DataFrame:
    """Aggregate ``invoice_items`` output with ``aggs`` per invoice and cutoff, keeping only valid baskets.

    One item over the size limit disqualifies an invoice permanently, so later items are dropped before the shuffle.
    """
    earliest_lines = top_n_per_group(
        lines, "invoice_no", [F.col("invoice_date")], MAX_BASKET_ITEMS + 1, "place"
    )
    grouped = explode_by_cutoff(earliest_lines, cutoffs).groupBy(
        "invoice_no", "cutoff_name"
    )
    invoices = grouped.agg(count("*").alias("size"), *aggs)
    return invoices.filter(
        F.col("size").between(MIN_BASKET_ITEMS, MAX_BASKET_ITEMS)
    ).drop("size")


def collect_baskets(lines: DataFrame, cutoffs: Cutoffs, *value_cols: str) -> DataFrame:
    """Collect the non-null ``value_cols`` values per basket. Unlike ``baskets``, this does not sort the lines.

    Each task pre-aggregates its lines by invoice. If a partial list exceeds the size limit, only its count is shuffled.
    """
    flags = {
        f"before_{name}": F.col("invoice_date") < timestamp_literal(cutoff)
        for name, cutoff in cutoffs.items()
    }
    flag_by_cutoff = dict(zip(cutoffs, flags))

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            for cutoff_name, flag in flag_by_cutoff.items():
                if not len(
                    filtered := batch.select(["invoice_no", flag, *value_cols]).filter(
                        batch[flag]
                    )
                ):
                    continue
                grouped = collect_batch_lists(filtered, ["invoice_no"])
                sizes = lengths(grouped[flag])
                in_limit = sizes <= MAX_BASKET_ITEMS
                lists = [
                    to_ragged_lists(
                        col.filter(in_limit).flatten(), lengths(col) * in_limit
                    )
                    for col in grouped.columns[2:]
                ]
                columns = [
                    grouped["invoice_no"],
                    pa.repeat(cutoff_name, len(sizes)),
                    sizes.astype(np.int32),
                    *lists,
                ]
                yield pa.record_batch(
                    columns, ["invoice_no", "cutoff_name", "size", *value_cols]
                )

    flagged_lines = lines.withColumns(flags).select("invoice_no", *flags, *value_cols)
    fields = (
        "invoice_no",
        "'' AS cutoff_name",
        "0 AS size",
        *(f"array({name}) AS {name}" for name in value_cols),
    )
    partial_baskets = flagged_lines.mapInArrow(
        pre_aggregate, flagged_lines.selectExpr(*fields).schema.simpleString()
    )
    partial_baskets = repartition_for_compute(
        partial_baskets, "invoice_no", growth=_LIST_GROWTH
    )
    merge_aggs = (flatten(collect_list(name)).alias(name) for name in value_cols)
    invoices = partial_baskets.groupBy("invoice_no", "cutoff_name").agg(
        F.sum("size").alias("size"), *merge_aggs
    )
    return invoices.filter(
        F.col("size").between(MIN_BASKET_ITEMS, MAX_BASKET_ITEMS)
    ).drop("size")


def aggregate_affinity_edges(pairs: DataFrame, item_counts: DataFrame) -> DataFrame:
    """Aggregate per-basket (``cutoff_name``, ``item_a``, ``item_b``) rows into a ``baskets`` count and ``affinity``.

    Affinity is the number of shared baskets divided by the geometric mean of the two items' purchase row counts.
    """
    edges = pairs.groupBy(pairs.columns).agg(count("*").alias("baskets"))
    for side in "ab":
        counts = item_counts.selectExpr(
            "cutoff_name", f"stock_code AS item_{side}", f"double(rows) AS rows_{side}"
        )
        edges = edges.join(counts, ["cutoff_name", f"item_{side}"])
    return edges.selectExpr(
        *pairs.columns, "baskets", "baskets / sqrt(rows_a * rows_b) AS affinity"
    )


def build_co_purchase_edges(
    lines: DataFrame, item_counts: DataFrame, cutoffs: Cutoffs
) -> DataFrame:
    """Compute ``baskets`` and ``affinity`` per cutoff and co-purchased item pair, with ``item_a`` < ``item_b``.

    ``lines`` is the output of ``invoice_items``, and ``item_counts`` has each item's purchase ``rows`` per cutoff.
    The basket size limit keeps the average fan-out below 25 pairs per purchase for any input.
    """
    items = sort_array(collect_list("stock_code")).alias("items")
    basket_items = repartition_for_compute(
        baskets(lines, cutoffs, items), xxhash64("invoice_no")
    )
    exploded = basket_items.select(
        "cutoff_name", "items", posexplode("items").alias("place", "item_a")
    )
    later_items = F.slice("items", F.col("place") + 2, MAX_BASKET_ITEMS)
    return aggregate_affinity_edges(
        exploded.select("cutoff_name", "item_a", explode(later_items).alias("item_b")),
        item_counts,
    )
