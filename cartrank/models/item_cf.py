"""Item-item collaborative filtering based on the cosine similarity of purchase counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartrank.functions.blocks import (
    ranks_to_cell_indices,
    aggregate_matrix,
    to_dense,
    to_lists,
)
from cartrank.functions.frames import repartition_for_compute
from cartrank.models.gram import (
    compute_block_gram,
    candidate_vectors,
    compute_history_gram,
)
from cartrank.models.lists import top_k_from_blocks
from cartrank.operators.candidates import Candidates
from cartrank.operators.curves import count_grid_scores

# Round scores to this many decimals so that floating-point summation order cannot affect the ranking.
SCORE_DECIMALS = 9


def _gram_to_cosine_similarity(gram: np.ndarray) -> np.ndarray:
    """Convert a Gram matrix of counts to cosine similarities, with self-similarity set to 0."""
    norms = np.sqrt(np.maximum(gram.diagonal(), 1))
    return np.minimum((gram - np.diag(gram.diagonal())) / np.outer(norms, norms), 1.0)


def build_similarity_edges(customers: DataFrame, candidates: Candidates) -> DataFrame:
    """Return ``item_a`` < ``item_b``, ``common_buyers`` and ``similarity`` per candidate pair with a common buyer."""
    spark = customers.sparkSession
    num_candidates = len(candidates)

    def accumulate_block(
        sums: np.ndarray, ranks: pa.ListArray, counts: pa.ListArray
    ) -> None:
        sums[:num_candidates] += compute_block_gram(ranks, num_candidates, counts)
        sums[num_candidates:] += compute_block_gram(ranks, num_candidates)

    sums = aggregate_matrix(
        customers.select("history_ranks", "history_counts"),
        accumulate_block,
        (2 * num_candidates, num_candidates),
    )
    columns = {
        "similarity": to_lists(_gram_to_cosine_similarity(sums[:num_candidates])),
        "common_buyers": to_lists(sums[num_candidates:].astype(np.int64)),
    }
    exploded = repartition_for_compute(
        candidates.frame(spark, columns), "cand_rank"
    ).selectExpr(
        "stock_code AS item_a",
        "posexplode(arrays_zip(common_buyers, similarity)) AS (place, cell)",
    )
    edges = exploded.select(
        "item_a", candidates.code_at(col("place") + 1).alias("item_b"), "cell.*"
    )
    return edges.filter("common_buyers > 0 AND item_a < item_b")


def _score_block(history_ranks: pa.ListArray, similarity: np.ndarray) -> np.ndarray:
    return np.round(
        to_dense(history_ranks, len(similarity)) @ similarity, SCORE_DECIMALS
    )


@dataclass(frozen=True)
class ItemCF:
    """Scores each candidate by summing its similarity to the other candidates the customer has purchased."""

    similarity: Broadcast
    width: int

    @classmethod
    def fit(cls, customers: DataFrame, candidates: Candidates) -> ItemCF:
        similarity = _gram_to_cosine_similarity(
            compute_history_gram(customers, len(candidates))
        )
        return cls(
            customers.sparkSession.sparkContext.broadcast(similarity), len(candidates)
        )

    def recommend(self, customers: DataFrame, k: int) -> DataFrame:
        similarity = self.similarity
        return top_k_from_blocks(
            customers,
            ["history_ranks"],
            lambda history_ranks: _score_block(history_ranks, similarity.value),
            min(k, self.width),
            fallback_score=0.0,
        )

    def score_counts(self, customers: DataFrame) -> DataFrame:
        """Run ``count_grid_scores`` over all customer-candidate pairs, using test purchases as positives."""
        similarity = self.similarity

        def compute_scores(
            history_ranks: pa.ListArray, test_ranks: pa.ListArray
        ) -> tuple[np.ndarray, np.ndarray]:
            scores = _score_block(history_ranks, similarity.value)
            return scores, scores[ranks_to_cell_indices(test_ranks)]

        return count_grid_scores(
            repartition_for_compute(customers, "customer_id").select(
                "history_ranks", "test_ranks"
            ),
            compute_scores,
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        return candidate_vectors(spark, self.similarity.value)
