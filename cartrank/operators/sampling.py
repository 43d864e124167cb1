"""Reproducible negative sampling and the labelled pairs built from it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, size, xxhash64

from cartrank.functions.blocks import (
    top_k_indices,
    block_udf,
    ranks_to_cell_indices,
    lengths,
    to_ragged_lists,
)
from cartrank.functions.frames import explode_with_position
from cartrank.operators.candidates import Candidates

UNIFORM = "uniform"
POPULARITY_BIASED = "popularity_biased"
# Approximate number of sampling keys computed per block, sized to fit in the CPU cache.
SAMPLING_BLOCK_CELLS = 32_000


def generate_uniforms(seeds: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` SplitMix64 outputs for each seed, scaled to (0, 1)."""
    state = (
        seeds.view(np.uint64)[:, None]
        + np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return (((state ^ (state >> 31)) >> 12) + 0.5) / 2**52


def _sample_weighted_indices(
    seeds: np.ndarray, excluded_ranks: pa.ListArray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of the ``count`` largest sampling keys per seed, with ``excluded_ranks`` sorted last."""
    is_excluded = np.zeros((len(seeds), len(weights)), bool)
    block_size = SAMPLING_BLOCK_CELLS // (len(weights) + 1) + 1
    sampled_blocks = []
    is_excluded[ranks_to_cell_indices(excluded_ranks)] = True
    is_uniform = (weights == 1).all()
    for start in range(0, len(seeds), block_size):
        uniforms = generate_uniforms(seeds[start : start + block_size], len(weights))
        # Skip the logarithm for uniform weights, where it would not change the order.
        sampling_keys = uniforms if is_uniform else np.log(uniforms) / weights
        sampling_keys[is_excluded[start : start + block_size]] = -np.inf
        sampled_blocks.append(top_k_indices(sampling_keys, count))
    return np.concatenate(sampled_blocks)


def sample_without_replacement(
    seed: Column, excluded: Column, weights: np.ndarray, count: int
) -> Column:
    """Sample up to ``count`` ranks not in ``excluded``, in draw order, with each draw proportional to ``weights``.

    Each rank gets an exponential variate with its weight as the rate, and the smallest are selected
    (Efraimidis and Spirakis, 2006). A row's sample depends only on its seed, not on the partitioning.
    """

    def sample_batch(seeds: pa.Array, excluded_ranks: pa.ListArray) -> pa.ListArray:
        indices = _sample_weighted_indices(
            seeds.to_numpy(), excluded_ranks, weights, count
        )
        sizes = np.minimum(count, len(weights) - lengths(excluded_ranks))
        return to_ragged_lists(
            indices[np.arange(indices.shape[1]) < sizes[:, None]] + 1, sizes
        )

    return block_udf(sample_batch, "array<int>")(seed, excluded)


def is_labeled(window: str) -> Column:
    """Return the filter for customers to label: those active in ``window`` and, for validation, also in train."""
    is_active = col(f"{window}_items") > 0
    return is_active & (col("train_items") > 0) if window == "validation" else is_active


def with_labels(
    customers_df: DataFrame,
    window: str,
    candidates: Candidates,
    num_negatives: int,
    seed: int,
    policy: str = UNIFORM,
) -> DataFrame:
    """Add each customer's ``positives`` in a window, sampled ``negatives``, and their concatenation as ``ranks``."""
    weights_by_policy = {
        UNIFORM: np.ones(len(candidates)),
        POPULARITY_BIASED: np.array(candidates.train_purchases, float),
    }
    if policy not in weights_by_policy:
        raise ValueError(
            f"unknown sampling policy {policy!r}; choose from {list(weights_by_policy)}"
        )
    positives = col(f"{window}_ranks")
    customer_seed = xxhash64(lit(seed), lit(window), "customer_id")
    negatives = sample_without_replacement(
        customer_seed, positives, weights_by_policy[policy], num_negatives
    )
    labeled_df = customers_df.withColumns(
        {"positives": positives, "negatives": negatives}
    )
    return labeled_df.withColumn("ranks", concat("positives", "negatives"))


def pair_label(pair_no: Column, positive_count: Column) -> Column:
    """Return 1 for a positive pair and 0 for a negative one. A customer's positives are numbered first."""
    return (pair_no <= positive_count).cast("int")


def explode_labeled_pairs(labeled_df: DataFrame) -> DataFrame:
    """Explode to one row per labelled pair: the customer's columns plus ``pair_no``, ``cand_rank`` and ``label``."""
    pair_no = col("place") + 1
    pairs_df = explode_with_position(labeled_df, "ranks", "cand_rank")
    return pairs_df.withColumns(
        {"pair_no": pair_no, "label": pair_label(pair_no, size("positives"))}
    ).drop("place")
