"""Popularity baseline: recommend the same best sellers to every customer, optionally excluding seen items."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    countDistinct,
    count_if,
    desc,
    element_at,
    lit,
    size,
    transform,
)

from cartrank.functions.frames import array_literal, create_small_df
from cartrank.operators.candidates import Candidates
from cartrank.operators.footprints import to_sparse_matrix
from cartrank.operators.windows import TimeSplit


def count_invoices_per_item(
    purchases: DataFrame, item_col: str = "stock_code"
) -> DataFrame:
    return purchases.groupBy(item_col).agg(
        countDistinct("invoice_no").alias("invoices")
    )


@dataclass(frozen=True)
class Popularity:
    """Popularity model with one score per candidate, ordered by candidate rank."""

    scores: tuple[int, ...]
    skips_seen: bool = False

    @classmethod
    def by_invoices(cls, history: DataFrame, candidates: Candidates) -> Popularity:
        """Score each candidate by its distinct invoice count."""
        return cls._of(
            count_invoices_per_item(candidates.with_rank(history), "cand_rank"),
            candidates,
        )

    @classmethod
    def with_candidates(
        cls, purchases: DataFrame, split: TimeSplit, top_n: int
    ) -> tuple[Popularity, Candidates]:
        """Return the ``by_invoices`` model and the ``top_n`` most frequent training items, using a single scan."""
        aggs = count_if(split.within("train")).alias("rows"), countDistinct(
            "invoice_no"
        ).alias("invoices")
        item_counts = (
            purchases.filter(split.within("history"))
            .groupBy("stock_code")
            .agg(*aggs)
            .filter("rows > 0")
        )
        top_items = (
            item_counts.orderBy(desc("rows"), "stock_code").limit(top_n).collect()
        )
        codes, row_counts, invoice_counts = (
            tuple(item[name] for item in top_items) for name in item_counts.columns
        )
        return cls(invoice_counts), Candidates(codes, row_counts)

    @classmethod
    def by_interactions(
        cls, histories: DataFrame, candidates: Candidates
    ) -> Popularity:
        """Score each candidate by its historical interaction count, for logs that have no invoices."""
        return cls._of(
            to_sparse_matrix(histories).groupBy("cand_rank").agg(F.sum("purchases")),
            candidates,
        )

    @classmethod
    def _of(cls, score_by_rank: DataFrame, candidates: Candidates) -> Popularity:
        scores = dict(score_by_rank.collect())
        return cls(tuple(scores.get(rank, 0) for rank in range(1, len(candidates) + 1)))

    def unseen_only(self) -> Popularity:
        """Return a copy of the model that excludes candidates already in a customer's history."""
        return replace(self, skips_seen=True)

    def order(self) -> Column:
        """Return an array of all candidate ranks, most popular first."""
        return array_literal(
            sorted(
                range(1, len(self.scores) + 1), key=lambda rank: -self.scores[rank - 1]
            ),
            "int",
        )

    def score_at(self, rank: Column) -> Column:
        """Look up a candidate's score by its rank."""
        return element_at(array_literal(self.scores, "bigint"), rank)

    def recommend(self, histories: DataFrame, k: int) -> DataFrame:
        eligible = self.order()
        if self.skips_seen:
            eligible = array_except(
                F.slice(eligible, 1, size("history_ranks") + k), "history_ranks"
            )
        recommendations = histories.withColumn("ranks", F.slice(eligible, 1, k))
        return recommendations.withColumns(
            {"scores": transform("ranks", self.score_at), "is_fallback": lit(False)}
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        return create_small_df(
            spark, enumerate(self.scores, start=1), "cand_rank int, score bigint"
        )
