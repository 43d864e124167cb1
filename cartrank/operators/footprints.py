"""Per-window candidate interactions, aggregated into one bounded-size row per customer.

Sampling, the collaborative filtering models and all ranking metrics need nothing else from the log. After this
aggregation they run without further shuffles and are unaffected by skew: a customer who accounts for a third
of the log is still a single row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    when,
)

from cartrank.functions.blocks import (
    block_udf,
    coalesce_batches,
    lengths,
    to_ragged_lists,
)
from cartrank.functions.frames import repartition_for_compute
from cartrank.functions.sparse import from_binary, to_binary
from cartrank.operators.candidates import Candidates
from cartrank.operators.skew import repartition_groups
from cartrank.operators.windows import WINDOWS, TimeSplit

_PERIODS = (*WINDOWS, "history")
_ITEM_COUNT_COLUMNS = tuple(f"{prefix}_items" for prefix in (*_PERIODS, "repeat"))
_ARRAY_ELEMENT_TYPES = {
    f"{period}_{name}": dtype
    for period in _PERIODS
    for name, dtype in (("ranks", "int"), ("counts", "bigint"))
}
# A pair aggregation task holds two hash tables, each with an entry for nearly every input row.
_PAIR_SIZE_FACTOR = 2


def _pack_partial_aggregates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate distinct pairs by customer into ``_ITEM_COUNT_COLUMNS`` and packed candidate ranks and counts."""
    for batch in coalesce_batches(batches):
        customers = batch["customer_id"].dictionary_encode("encode")
        customer_idx, num_customers = customers.indices.to_numpy(), len(
            customers.dictionary
        )
        cells = np.column_stack(
            [batch[name].to_numpy() for name in ("cand_rank", *WINDOWS)]
        )
        is_candidate, in_train, in_validation, in_test = cells.T > 0
        masks = (
            in_train,
            in_validation,
            in_test,
            in_train | in_validation,
            in_test & (in_train | in_validation),
        )
        totals = [
            np.bincount(customer_idx[mask], minlength=num_customers) for mask in masks
        ]
        customer_idx, cells = customer_idx[is_candidate], cells[is_candidate]
        sizes = cells.shape[1] * np.bincount(customer_idx, minlength=num_customers)
        packed = to_binary(cells.take(np.argsort(customer_idx), axis=0).ravel(), sizes)
        yield pa.record_batch(
            [customers.dictionary, *totals, packed],
            ["customer_id", *_ITEM_COUNT_COLUMNS, "cells"],
        )


def _unpack_cells_by_period(cells: pa.ListArray) -> pa.StructArray:
    """Unpack each customer's cells into the per-period rank and count arrays in ``_ARRAY_ELEMENT_TYPES``."""
    rows = from_binary(cells.flatten(), np.int64).reshape(-1, 1 + len(WINDOWS))
    rows_per_chunk = pc.binary_length(cells.flatten()).to_numpy() // (
        rows.itemsize * rows.shape[1]
    )
    customer_idx = np.arange(len(cells)).repeat(lengths(cells)).repeat(rows_per_chunk)
    (ranks, train, validation, test), arrays = (
        rows.take(np.argsort(customer_idx << 32 | rows[:, 0]), axis=0).T,
        [],
    )
    for counts in (train, validation, test, train + validation):
        nonzero_idx = np.flatnonzero(counts)
        sizes = np.bincount(customer_idx[nonzero_idx], minlength=len(cells))
        arrays += [
            to_ragged_lists(ranks[nonzero_idx].astype(np.int32), sizes),
            to_ragged_lists(counts[nonzero_idx], sizes),
        ]
    return pa.StructArray.from_arrays(arrays, list(_ARRAY_ELEMENT_TYPES))


def build_customer_interactions(
    events: DataFrame, split: TimeSplit, candidates: Candidates
) -> DataFrame:
    """Return one row per ``customer_id`` with three columns for each of 'train', 'validation', 'test' and 'history'.

    ``*_items`` counts the customer's distinct items, including non-candidates. ``*_ranks`` holds the ranks of the
    candidate items in ascending order, and ``*_counts`` holds the corresponding event counts.
    In addition, ``repeat_items`` counts the test items that also appear in the history.
    """
    window_idx = coalesce(
        *(when(split.within(name), i) for i, name in enumerate(WINDOWS))
    )
    df = events.select("customer_id", "stock_code", window_idx.alias("window"))
    df = repartition_groups(df, "customer_id", "stock_code", _PAIR_SIZE_FACTOR)
    pairs = df.groupBy("customer_id", "part", "stock_code").agg(
        *(count_if(col("window") == i).alias(name) for i, name in enumerate(WINDOWS))
    )
    ranked = candidates.with_rank(pairs, "left").selectExpr(
        "customer_id", "nvl(cand_rank, 0) AS cand_rank", *WINDOWS
    )
    fields = [
        " ".join(ranked.dtypes[0]),
        *(f"{name} bigint" for name in _ITEM_COUNT_COLUMNS),
        "cells binary",
    ]
    partials = repartition_for_compute(
        ranked.mapInArrow(_pack_partial_aggregates, ", ".join(fields)), "customer_id"
    ).groupBy("customer_id")
    totals = (F.sum(name).alias(name) for name in _ITEM_COUNT_COLUMNS)
    customers = partials.agg(*totals, collect_list("cells").alias("cells"))
    unpack_udf = block_udf(
        _unpack_cells_by_period,
        ", ".join(
            f"{name} array<{dtype}>" for name, dtype in _ARRAY_ELEMENT_TYPES.items()
        ),
    )
    return customers.withColumn("lists", unpack_udf("cells")).select(
        "customer_id", *_ITEM_COUNT_COLUMNS, "lists.*"
    )


def candidate_purchase_count(period: str, rank_col: str = "cand_rank") -> Column:
    """Return the customer's event count for a candidate in the given period, or 0 if there are no events."""
    return expr(
        f"coalesce(get({period}_counts, cast(array_position({period}_ranks, {rank_col}) AS int) - 1), 0)"
    )


def to_sparse_matrix(interactions: DataFrame, period: str = "history") -> DataFrame:
    """Return a period's sparse customer-candidate matrix as (``customer_id``, ``cand_rank``, ``purchases``) rows."""
    entries = inline(arrays_zip(f"{period}_ranks", f"{period}_counts")).alias(
        "cand_rank", "purchases"
    )
    return interactions.select("customer_id", entries)
