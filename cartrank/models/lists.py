"""Build top-k lists from candidate scores and explode them into rows. Ties are broken by lowest ``cand_rank``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from cartrank.functions.blocks import top_k_indices, block_udf, to_ragged_lists
from cartrank.functions.frames import explode_with_position
from cartrank.operators.candidates import Candidates
from cartrank.operators.ordering import top_n_per_group


class Recommender(Protocol):
    """Interface for models that add top-k recommendations to customer rows."""

    def recommend(self, customers: DataFrame, k: int) -> DataFrame:
        """Return the input rows with ``ranks``, ``scores`` and ``is_fallback`` columns added."""


class StorableRecommender(Recommender, Protocol):
    """A recommender whose parameters can be saved to measure model size."""

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return all learned parameters as a DataFrame."""


def top_k_from_blocks(
    customers: DataFrame,
    input_cols: Sequence[str],
    score_block: Callable[..., np.ndarray],
    k: int | Column,
    is_known: Column | None = None,
    fallback_score: float | None = None,
) -> DataFrame:
    """Score all candidates for one block of customers at a time, so that tasks emit only the top ``k`` per customer.

    ``score_block`` maps ``input_cols`` to a customer-by-candidate score matrix. Customers unknown to the model
    fall back to the first ``k`` candidates. By default, a customer is unknown if the first input is null or empty.
    """

    def select_top_k(
        known_mask: pa.BooleanArray, k_values: pa.Array, *columns: pa.Array
    ) -> pa.StructArray:
        known_rows = np.flatnonzero(known_mask)
        sizes = k_values.to_numpy()
        top_indices = np.tile(
            np.arange(sizes.max(), dtype=np.int32), (len(known_mask), 1)
        )
        top_scores = np.zeros(top_indices.shape)
        within_k = top_indices < sizes[:, None]
        scores = (
            score_block(*(column.take(known_rows) for column in columns))
            if len(known_rows)
            else None
        )
        for size in np.unique(sizes[known_rows]):
            size_mask = sizes[known_rows] == size
            top_indices[known_rows[size_mask], :size] = selected = top_k_indices(
                scores[size_mask], size
            )
            top_scores[known_rows[size_mask], :size] = scores[
                np.flatnonzero(size_mask)[:, None], selected
            ]
        list_arrays = [
            to_ragged_lists(values[within_k], sizes)
            for values in (top_indices + 1, top_scores)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ranks", "scores"])

    is_known = (
        expr(f"coalesce(array_size({input_cols[0]}), 0) > 0")
        if is_known is None
        else is_known
    )
    length = lit(k).cast("int")
    top_k_col = block_udf(
        select_top_k, "struct<ranks: array<int>, scores: array<double>>"
    )(is_known, length, *input_cols)
    fallback_scores = array_repeat(lit(fallback_score).cast("double"), length)
    scores = when(is_known, col("list.scores")).otherwise(fallback_scores)
    columns = {"ranks": col("list.ranks"), "scores": scores, "is_fallback": ~is_known}
    return customers.withColumn("list", top_k_col).withColumns(columns).drop("list")


def top_k_from_scores(customers: DataFrame, scored: DataFrame, k: int) -> DataFrame:
    """Add each customer's top ``k`` ``(cand_rank, score)`` rows as arrays, or null if they have no scores."""
    order_by = [desc("score"), col("cand_rank")]
    top_k_df = top_n_per_group(
        scored.select("customer_id", "cand_rank", "score"),
        "customer_id",
        order_by,
        k,
        "place",
    )
    entries = sort_array(collect_list(struct("place", "cand_rank", "score")))
    recommendations = top_k_df.groupBy("customer_id").agg(
        entries["cand_rank"].alias("ranks"), entries["score"].alias("scores")
    )
    return customers.join(recommendations, "customer_id", "left").withColumn(
        "is_fallback", lit(False)
    )


def explode_recommendations(
    recommendations: DataFrame, candidates: Candidates
) -> DataFrame:
    """Explode lists into rows with ``rec_rank``, ``cand_rank``, ``stock_code`` and ``score``, keeping other columns."""
    stock_code = candidates.code_at(col("cand_rank"))
    columns = {
        "rec_rank": expr("place + 1"),
        "stock_code": stock_code,
        "score": expr("get(scores, place)"),
    }
    return (
        explode_with_position(recommendations, "ranks", "cand_rank")
        .withColumns(columns)
        .drop("place", "ranks", "scores")
    )
