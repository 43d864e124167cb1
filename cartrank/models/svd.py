"""Recommendations from a low-rank reconstruction of the customer-by-candidate count matrix."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cartrank.functions.blocks import to_dense
from cartrank.functions.frames import create_small_df
from cartrank.models.gram import candidate_vectors, compute_history_gram
from cartrank.models.lists import top_k_from_blocks
from cartrank.operators.candidates import Candidates

# Singular values below this fraction of the largest, and scores below this magnitude, are numerical noise.
NOISE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TruncatedSvd:
    """Truncated SVD model that reconstructs a customer's row by projecting it onto the top right singular vectors.

    The matrix is tall and skinny, so these are computed as the eigenvectors of its Gram matrix. One pass over the
    customers gives the exact decomposition, and no per-customer state has to be stored.
    """

    directions: np.ndarray
    singular_values: np.ndarray
    squared_norm: float

    @classmethod
    def fit(
        cls, histories: DataFrame, candidates: Candidates, n_components: int
    ) -> TruncatedSvd:
        gram = compute_history_gram(histories, len(candidates))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        singular_values = np.sqrt(eigenvalues[::-1][:n_components].clip(min=0))
        singular_values[
            singular_values < NOISE_TOLERANCE * singular_values.max(initial=0)
        ] = 0
        components = np.ascontiguousarray(eigenvectors[:, ::-1][:, :n_components])
        return cls(
            components,
            np.pad(singular_values, (0, n_components - len(singular_values))),
            float(gram.trace()),
        )

    def spectrum(self, spark: SparkSession) -> DataFrame:
        """Return each singular value with the cumulative fraction of the matrix's squared norm explained."""
        explained_ratio = np.minimum(
            np.cumsum(self.singular_values**2) / max(self.squared_norm, 1), 1
        )
        rows = zip(
            range(1, len(explained_ratio) + 1),
            self.singular_values.tolist(),
            explained_ratio.tolist(),
        )
        return create_small_df(
            spark, rows, "component int, singular_value double, captured_share double"
        )

    def recommend(self, histories: DataFrame, k: int) -> DataFrame:
        components = self.directions

        def reconstruct(ranks: pa.ListArray, counts: pa.ListArray) -> np.ndarray:
            scores = (
                to_dense(ranks, len(components), counts) @ components @ components.T
            )
            return np.where(np.abs(scores) < NOISE_TOLERANCE, 0.0, scores)

        return top_k_from_blocks(
            histories,
            ["history_ranks", "history_counts"],
            reconstruct,
            min(k, len(components)),
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        return candidate_vectors(spark, self.directions)
