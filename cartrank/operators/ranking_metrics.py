"""Precision, recall, hit rate, average precision and NDCG of top-k lists.

All five are derived from two columns per customer: the number of relevant items (``positives``) and their positions
in the list (``hit_places``). ``compute_list_hits`` and ``compute_table_hits`` build these columns from recommendations
stored as arrays and as rows, respectively.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

K_VALUES = (5, 10, 20)
PRIMARY_K = 10
METRICS = ("precision", "recall", "hit_rate", "ap", "ndcg")


def compute_list_hits(recommendations: DataFrame, window: str = "test") -> DataFrame:
    """Match each customer's recommended ``ranks`` against their positives in ``window``. A null list has no hits."""
    positions = f"transform(coalesce(ranks, array()), (rank, i) -> if(array_contains({window}_ranks, rank), i + 1, 0))"
    return recommendations.withColumns(
        {
            "positives": col(f"{window}_items"),
            "hit_places": array_remove(expr(positions), 0),
        }
    )


def compute_table_hits(
    recommendations: DataFrame, purchases: DataFrame, depth: int
) -> DataFrame:
    """Compute ``positives`` and ``hit_places`` from any table of ``customer_id``, ``rec_rank`` and ``stock_code``.

    Returns one row per customer in ``purchases``. Duplicate recommendations count once, at their best rank.
    """
    key = ["customer_id", "stock_code"]
    top_k = (
        recommendations.filter(col("rec_rank").between(1, depth))
        .groupBy(key)
        .agg(F.min("rec_rank").alias("at"))
    )
    positives = purchases.select(key).distinct().join(top_k, key, "left")
    return positives.groupBy("customer_id").agg(
        count("*").alias("positives"), sort_array(collect_set("at")).alias("hit_places")
    )


def _metric_exprs(k: int) -> dict[str, str]:
    """Return per-customer SQL expressions for the number of ``hits`` and each of the ``METRICS`` at ``k``."""
    positions = f"filter(hit_places, place -> place <= {k})"
    max_hits = f"int(least(positives, {k}))"
    ideal_dcgs = ", ".join(
        f"{dcg}D" for dcg in accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))
    )

    def sum_over_hits(term: str) -> str:
        return f"aggregate(transform({positions}, (place, earlier) -> {term}), 0D, (so_far, term) -> so_far + term)"

    return {
        "hits": f"bigint(size({positions}))",
        "precision": f"size({positions}) / {k}",
        "recall": f"size({positions}) / positives",
        "hit_rate": f"double(size({positions}) > 0)",
        "ap": f"{sum_over_hits('(earlier + 1) / place')} / {max_hits}",
        "ndcg": f"least({sum_over_hits('1 / log2(place + 1)')} / element_at(array({ideal_dcgs}), {max_hits}), 1D)",
    }


def metric_at_k(metric: str, k: int) -> Column:
    """Return the per-customer value of one of the ``METRICS`` at ``k``."""
    if metric not in METRICS:
        raise ValueError(f"unknown measure {metric!r}; choose from {METRICS}")
    return expr(_metric_exprs(k)[metric])


def mean_metrics_at_k(k: int, *metrics: str, prefix: str = "") -> list[Column]:
    """Return aggregate expressions that average each metric over customers, with aliases like ``recall_10``."""
    return [
        avg(metric_at_k(metric, k)).alias(f"{prefix}{metric}_{k}") for metric in metrics
    ]


def compute_customer_metrics(
    hits: DataFrame, group_cols: Sequence[str] = (), depths: Sequence[int] = K_VALUES
) -> DataFrame:
    """Return all metrics, with one row per customer and depth ``k``."""

    def metrics_struct(k: int) -> Column:
        values = (metric_at_k(metric, k).alias(f"{metric}_at_k") for metric in METRICS)
        hit_count = expr(_metric_exprs(k)["hits"]).alias("hits")
        return struct(lit(k).alias("k"), "customer_id", "positives", hit_count, *values)

    return hits.select(*group_cols, inline(array(*map(metrics_struct, depths))))


def compute_mean_metrics(
    hits: DataFrame, depths: Sequence[int] = K_VALUES, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per depth ``k`` with the customer count, any ``extra_aggs`` and the mean of each metric."""

    def metrics_struct(k: int) -> Column:
        means = (
            avg(metric_at_k(metric, k)).alias(f"{metric}_at_k") for metric in METRICS
        )
        return struct(
            lit(k).alias("k"), count("*").alias("customers"), *extra_aggs, *means
        )

    summary = hits.agg(array(*map(metrics_struct, depths)).alias("depths"))
    return summary.select(inline("depths")).withColumnRenamed("ap_at_k", "map_at_k")
