"""The candidate-by-candidate Gram matrix of purchase counts, used for item similarity and SVD."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartrank.functions.blocks import aggregate_matrix, to_dense, to_lists


def compute_block_gram(
    ranks: pa.ListArray, num_candidates: int, counts: pa.ListArray | None = None
) -> np.ndarray:
    """Compute the partial Gram matrix for one block. Without ``counts``, entries are the number of common buyers."""
    block = to_dense(ranks, num_candidates, counts)
    return block.T @ block


def compute_history_gram(customers: DataFrame, num_candidates: int) -> np.ndarray:
    """Compute the pairwise dot products of the candidates' purchase count vectors across all customers.

    Tasks multiply dense blocks of customers instead of exploding item pairs, so a customer who bought
    every candidate costs no more than one who bought two.
    """

    def accumulate_block(
        gram: np.ndarray, ranks: pa.ListArray, counts: pa.ListArray
    ) -> None:
        gram += compute_block_gram(ranks, num_candidates, counts)

    buyers = customers.filter("size(history_ranks) > 0").select(
        "history_ranks", "history_counts"
    )
    return aggregate_matrix(buyers, accumulate_block, (num_candidates, num_candidates))


def candidate_vectors(spark: SparkSession, matrix: np.ndarray) -> DataFrame:
    """Convert a matrix with one row per candidate to a ``(cand_rank, vector)`` DataFrame."""
    ranks = np.arange(1, len(matrix) + 1, dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"cand_rank": ranks, "vector": to_lists(matrix)})
    )
