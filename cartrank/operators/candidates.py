"""Selection of the bounded candidate item set for recommenders, and its recall on future purchases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    element_at,
    inline,
    lit,
    struct,
    try_divide,
)

from cartrank.functions.frames import array_literal
from cartrank.functions.values import ratio_or_zero, total
from cartrank.settings import MAX_CANDIDATES


@dataclass(frozen=True)
class Candidates:
    """Item codes ordered by descending training frequency; ``cand_rank`` is an item's 1-based position.

    The set is capped at ``MAX_CANDIDATES``. All broadcasts of per-candidate data and all per-customer
    rank arrays rely on this limit.
    """

    codes: tuple[str, ...]
    train_purchases: tuple[int, ...]

    @classmethod
    def most_frequent(cls, train: DataFrame, size: int) -> Candidates:
        """Select the top ``size`` items by training row count, breaking ties by stock code."""
        return cls.from_counts(
            train.groupBy("stock_code").agg(count("*").alias("train_purchases")), size
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, size: int) -> Candidates:
        """Select the top ``size`` items by ``train_purchases``, breaking ties by stock code."""
        if size > MAX_CANDIDATES:
            raise ValueError(
                f"at most {MAX_CANDIDATES} candidates are supported, not {size}"
            )
        rows = (
            counts.orderBy(desc("train_purchases"), "stock_code").limit(size).collect()
        )
        return cls(
            tuple(row.stock_code for row in rows),
            tuple(row.train_purchases for row in rows),
        )

    def __len__(self) -> int:
        return len(self.codes)

    def frame(
        self, spark: SparkSession, columns: Mapping[str, np.ndarray] | None = None
    ) -> DataFrame:
        """Return a DataFrame of ``cand_rank``, ``stock_code`` and ``columns`` (``train_purchases`` by default)."""
        ranks = np.arange(1, len(self) + 1, dtype=np.int32)
        codes = pa.array(self.codes, pa.string())
        columns = (
            {"train_purchases": np.array(self.train_purchases, np.int64)}
            if columns is None
            else columns
        )
        return spark.createDataFrame(
            pa.table({"cand_rank": ranks, "stock_code": codes, **columns})
        ).coalesce(1)

    def with_rank(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``cand_rank`` by joining on ``stock_code``; a 'left' join keeps non-candidates with a null rank."""
        return df.join(broadcast(self.frame(df.sparkSession, {})), "stock_code", how)

    def code_at(self, rank: Column) -> Column:
        """Look up the ``stock_code`` for a candidate rank without a join."""
        return element_at(array_literal(self.codes, "string"), rank)

    def all_ranks(self) -> Column:
        return array_literal(range(1, len(self) + 1), "int")


def candidate_recall(
    interactions: DataFrame,
    windows: Sequence[str],
    sizes: Sequence[int],
    num_candidates: int,
) -> DataFrame:
    """Compute the recall of the ``top_n`` candidates for each window and each ``top_n`` in ``sizes``.

    This is an upper bound on any ranker's recall. ``num_candidates`` is the size of the candidate set used to
    build ``interactions``. All combinations are computed in a single pass.
    """

    def build_metrics(window: str, size: int) -> Column:
        positives = col(f"{window}_items")
        retrievable = F.size(F.filter(f"{window}_ranks", lambda rank: rank <= size))
        customers = count_if(positives > 0)
        fully_representable = count_if((positives > 0) & (retrievable == positives))
        return struct(
            lit(size).alias("top_n"),
            lit(window).alias("split_name"),
            customers.alias("customers"),
            total(positives).alias("positives"),
            total(retrievable).alias("retrievable"),
            (total(positives) - total(retrievable)).alias("excluded"),
            ratio_or_zero(total(retrievable), total(positives)).alias(
                "aggregate_recall"
            ),
            ratio_or_zero(F.sum(try_divide(retrievable, positives)), customers).alias(
                "mean_customer_recall"
            ),
            fully_representable.alias("fully_representable"),
            (100 * ratio_or_zero(fully_representable, customers)).alias(
                "fully_representable_pct"
            ),
            lit(min(size, num_candidates)).cast("bigint").alias("candidates"),
        )

    metrics = array(
        *(build_metrics(window, size) for size in sizes for window in windows)
    )
    return interactions.agg(metrics.alias("audits")).select(inline("audits"))
