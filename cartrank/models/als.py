"""Implicit matrix factorisation by alternating least squares (Hu, Koren and Volinsky, 2008).

Spark ML's ALS requires 32-bit ids, shuffles all buyers of an item to a single block and scales regularisation
by interaction count. The small candidate set allows a simpler approach here: item factors are sent to every
task, each task solves its customers' factors locally, and only the items' normal equations are aggregated. Each
iteration is one scan with a fixed-size shuffle, regardless of skew in item popularity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, size

from cartrank.functions.blocks import (
    block_udf,
    ranks_to_cell_indices,
    lengths,
    aggregate_matrix,
    to_lists,
)
from cartrank.functions.frames import cached, get_cluster_parallelism
from cartrank.models.gram import candidate_vectors
from cartrank.models.lists import top_k_from_blocks
from cartrank.operators.candidates import Candidates
from cartrank.operators.footprints import to_sparse_matrix
from cartrank.settings import AlsSpec

INIT_SCALE = 0.1
# Each task emits a few megabytes of partial sums per iteration, so smaller tasks are not worth the overhead.
MIN_TASK_CUSTOMERS = 3000
# Customers per batch. Each item's sums are updated once per batch.
SWEEP_CUSTOMERS = 10_000
# Approximate number of vectors per batched multiplication, chosen to fit in the CPU cache.
MAX_STACKED_VECTORS = 2048


def _batch_by_degree(
    neighbours: np.ndarray, degrees: np.ndarray, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-degree rows with their neighbours' vectors. ``neighbours`` is flattened in row order."""
    offsets = np.cumsum(degrees) - degrees
    order = np.argsort(degrees, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(degrees[order], prepend=0)))[
        1:
    ]:
        positions = np.arange(degrees[group[0]])
        batch_size = MAX_STACKED_VECTORS // len(positions) + 1
        for rows in np.split(group, range(batch_size, len(group), batch_size)):
            yield rows, vectors.take(
                neighbours.take(offsets[rows, None] + positions), axis=0
            )


def _solve_least_squares(
    neighbour_moments: np.ndarray, total_moments: np.ndarray, spec: AlsSpec
) -> np.ndarray:
    """Solve for each row's factors from moments summed over its neighbours and over the entire fixed side.

    A vector's moments are its terms in the normal equations: the vector and the upper triangle of its outer product.
    """
    n_factors = spec.factors
    moment_idx = np.zeros((n_factors, n_factors), int)
    moment_idx[np.triu_indices(n_factors)] = n_factors + np.arange(
        n_factors * (n_factors + 1) // 2
    )
    lhs = np.take(
        total_moments + spec.alpha * neighbour_moments,
        np.maximum(moment_idx, moment_idx.T),
        axis=1,
    )
    rhs = (1 + spec.alpha) * neighbour_moments[:, :n_factors, None]
    return np.linalg.solve(lhs + spec.regularisation * np.eye(n_factors), rhs)[:, :, 0]


def _solve_customer_factors(
    ranks: pa.ListArray, item_factors: np.ndarray, spec: AlsSpec
) -> np.ndarray:
    """Solve for customer factors given their purchased ``ranks``. Cost scales with purchases, not candidates.

    A change of basis turns the shared regularised Gram matrix into the identity. A customer with fewer items than
    factors then needs only one equation per item (the Woodbury identity).
    """
    gram = item_factors.T @ item_factors + spec.regularisation * np.eye(spec.factors)
    basis = np.linalg.inv(np.linalg.cholesky(gram))
    factors = np.zeros((len(ranks), spec.factors))
    for rows, vectors in _batch_by_degree(
        ranks.flatten().to_numpy() - 1, lengths(ranks), item_factors @ basis.T
    ):
        degree = vectors.shape[1]
        vectors_t = vectors.transpose(0, 2, 1)
        if degree < spec.factors:
            dual_coefs = np.linalg.solve(
                spec.alpha * (vectors @ vectors_t) + np.eye(degree),
                np.ones((len(rows), degree, 1)),
            )
            factors[rows] = (vectors_t @ dual_coefs)[:, :, 0]
        else:
            lhs = spec.alpha * (vectors_t @ vectors) + np.eye(spec.factors)
            factors[rows] = np.linalg.solve(lhs, vectors_t @ np.ones((degree, 1)))[
                :, :, 0
            ]
    return factors @ ((1 + spec.alpha) * basis)


def _run_als_iteration(
    histories: DataFrame, item_factors: np.ndarray, spec: AlsSpec, n_tasks: int
) -> np.ndarray:
    """Solve for customer factors with the items fixed, then for item factors with the customers fixed."""
    # After prepending 1 to a vector, its moments are the upper triangle of its outer product, minus the first entry.
    n_items = len(item_factors)
    moment_idx = np.flatnonzero(np.triu(np.ones((spec.factors + 1,) * 2)))[1:]

    def accumulate_moments(
        sums: np.ndarray, ranks: pa.ListArray, customer_counts: pa.Array
    ) -> None:
        vectors = np.column_stack(
            [np.ones(len(ranks)), _solve_customer_factors(ranks, item_factors, spec)]
        )
        vectors *= np.sqrt(customer_counts.to_numpy())[:, None]
        buyer_idx, item_idx = ranks_to_cell_indices(ranks)
        buyers_by_item = buyer_idx.take(
            np.argsort(item_idx.astype(np.min_scalar_type(n_items)), kind="stable")
        )
        for rows, buyer_vectors in _batch_by_degree(
            buyers_by_item, np.bincount(item_idx, minlength=n_items), vectors
        ):
            sums[rows] += (
                (buyer_vectors.transpose(0, 2, 1) @ buyer_vectors)
                .reshape(len(rows), -1)
                .take(moment_idx, axis=1)
            )
        sums[-1] += (vectors.T @ vectors).take(moment_idx)

    sums = aggregate_matrix(
        histories,
        accumulate_moments,
        (n_items + 1, len(moment_idx)),
        n_tasks,
        SWEEP_CUSTOMERS,
    )
    return _solve_least_squares(sums[:-1], sums[-1], spec)


@dataclass(frozen=True)
class ImplicitAls:
    """A fitted ALS model: the final item factors, plus the previous iteration's for recomputing customer factors."""

    footprints: DataFrame
    candidates: Candidates
    spec: AlsSpec
    item_factors: np.ndarray
    previous_item_factors: np.ndarray

    @classmethod
    def fit(
        cls, footprints: DataFrame, candidates: Candidates, spec: AlsSpec, seed: int
    ) -> ImplicitAls:
        """Factorise the customer-candidate purchase history matrix from a random initialisation."""
        buyers = footprints.filter("size(history_ranks) > 0")
        # Customers who bought the same set of candidates get the same factors and are solved once.
        histories = buyers.groupBy("history_ranks").count()
        n_tasks = min(
            get_cluster_parallelism(footprints.sparkSession),
            footprints.count() // MIN_TASK_CUSTOMERS + 1,
        )
        previous = current = np.random.default_rng(seed).normal(
            0, INIT_SCALE, (len(candidates), spec.factors)
        )
        with cached(histories.repartition(n_tasks, "history_ranks")) as histories:
            for _ in range(spec.sweeps):
                previous, current = current, _run_als_iteration(
                    histories, current, spec, n_tasks
                )
        return cls(buyers, candidates, spec, current, previous)

    def recommend(self, footprints: DataFrame, k: int) -> DataFrame:
        """Recommend the top ``k`` items by dot product. Customer factors are solved from footprints to avoid a join."""
        spec = self.spec
        item_factors = self.item_factors
        previous_factors = self.previous_item_factors

        def score(ranks: pa.ListArray) -> np.ndarray:
            return (
                _solve_customer_factors(ranks, previous_factors, spec) @ item_factors.T
            )

        return top_k_from_blocks(
            footprints, ["history_ranks"], score, min(k, len(item_factors))
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return ``side``, ``entity_id``, degree (``partners``) and ``factors`` for every trained customer and item."""
        spec = self.spec
        previous_factors = self.previous_item_factors

        def solve_factors(ranks: pa.ListArray) -> pa.ListArray:
            return to_lists(_solve_customer_factors(ranks, previous_factors, spec))

        customers = self.footprints.select(
            lit("customer").alias("side"),
            col("customer_id").alias("entity_id"),
            size("history_ranks").cast("bigint").alias("partners"),
            block_udf(solve_factors, "array<double>")("history_ranks").alias("factors"),
        )
        buyer_counts = to_sparse_matrix(self.footprints).groupBy("cand_rank").count()
        items = buyer_counts.join(
            broadcast(candidate_vectors(spark, self.item_factors)), "cand_rank"
        )
        item_code = self.candidates.code_at(col("cand_rank"))
        return customers.union(items.select(lit("item"), item_code, "count", "vector"))
