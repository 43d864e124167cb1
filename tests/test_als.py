from __future__ import annotations

import numpy as np
import pyarrow as pa

from cartrank.functions.frames import create_small_df
from cartrank.models.als import _solve_customer_factors, _run_als_iteration
from cartrank.settings import AlsSpec

SPEC = AlsSpec(factors=6)
ITEM_FACTORS = np.random.default_rng(0).normal(size=(20, SPEC.factors))


def _solve_dense(interactions: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    weighted_factors = (1 + SPEC.alpha * interactions)[:, None, :] * fixed_factors.T
    normal_matrices = weighted_factors @ fixed_factors + SPEC.regularisation * np.eye(
        SPEC.factors
    )
    return np.linalg.solve(
        normal_matrices, weighted_factors @ interactions[:, :, None]
    )[:, :, 0]


def test_als_iteration_matches_dense_solution_for_short_and_long_histories(spark):
    interactions = (
        np.random.default_rng(1).random((50, len(ITEM_FACTORS)))
        < np.linspace(0, 1, 50)[:, None]
    ).astype(float)
    customer_counts = 1 + np.arange(50) % 3
    rows = [
        ((np.flatnonzero(history) + 1).tolist(), int(count))
        for history, count in zip(interactions, customer_counts)
    ]
    histories_df = create_small_df(
        spark, rows, "history_ranks array<int>, count bigint"
    )
    all_interactions = interactions.repeat(customer_counts, 0)
    expected = _solve_dense(
        all_interactions.T, _solve_dense(all_interactions, ITEM_FACTORS)
    )
    np.testing.assert_allclose(
        _run_als_iteration(histories_df, ITEM_FACTORS, SPEC, 2), expected, atol=1e-10
    )


def test_short_history_solves_only_one_equation_per_item(monkeypatch):
    original_solve, system_sizes = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: system_sizes.append(lhs.shape[-1]) or original_solve(lhs, rhs),
    )
    factors = _solve_customer_factors(pa.array([[3, 9], [], [4]]), ITEM_FACTORS, SPEC)
    assert system_sizes == [1, 2] and factors.any(axis=1).tolist() == [
        True,
        False,
        True,
    ]
