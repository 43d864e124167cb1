"""Single-pass, sketch-based estimates of counts and quantiles that are expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    xxhash64,
)

from cartrank.functions.frames import union_with_tag
from cartrank.plans.datasets import read_interactions
from cartrank.plans.study import PurchaseStudy
from cartrank.settings import DEFAULTS, Settings

# A cutoff's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# Relative standard error of the dataset-level distinct counts.
DATASET_RELATIVE_ERROR = 0.01
# Log2 of the per-item HyperLogLog sketch size, giving a standard error of 1.2%.
ITEM_SKETCH_BITS = 13


def _approx_distinct_in_dataset(*columns: str) -> Column:
    """Estimate the distinct count. The result is independent of duplicates, row order and partitioning."""
    return approx_count_distinct(xxhash64(*columns), DATASET_RELATIVE_ERROR)


def _approx_distinct_per_item(column: str) -> Column:
    """Estimate the distinct count, capped at the row count.

    This sketch stays small for rare items, and hashing first ensures that empty strings are counted.
    """
    return least(
        hll_sketch_estimate(hll_sketch_agg(xxhash64(column), ITEM_SKETCH_BITS)),
        count("*"),
    )


def approx_time_cutoffs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each dataset's two split cutoffs in a single pass.

    One row per ``dataset_id`` and ``cutoff_name``. Each cutoff is an observed time within 0.025% of the exact rank.
    """
    cutoffs = percentile_approx(
        "time_value", list(settings.split_quantiles), QUANTILE_ACCURACY
    )
    agg_exprs = (
        count("*").alias("interactions"),
        cutoffs[0].alias("t1"),
        cutoffs[1].alias("t2"),
    )
    interaction_dfs = read_interactions(spark, data_dir, single_pass=True)
    wide_df = union_with_tag(
        {name: df.agg(*agg_exprs) for name, df in interaction_dfs.items()}, "dataset_id"
    )
    long_df = wide_df.unpivot(
        ["dataset_id", "interactions"], ["t1", "t2"], "cutoff_name", "cutoff"
    )
    return long_df.select("dataset_id", "cutoff_name", "interactions", "cutoff")


def approx_dataset_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's distinct users, items and user-item pairs without shuffling its rows.

    One row per ``dataset_id``. The ``interactions`` count is exact, and duplicate rows do not affect the estimates.
    """
    agg_exprs = (
        count("*").alias("interactions"),
        _approx_distinct_in_dataset("customer_id").alias("approx_users"),
        _approx_distinct_in_dataset("stock_code").alias("approx_items"),
        _approx_distinct_in_dataset("customer_id", "stock_code").alias("approx_pairs"),
    )
    interaction_dfs = read_interactions(spark, data_dir, single_pass=True)
    return union_with_tag(
        {name: df.agg(*agg_exprs) for name, df in interaction_dfs.items()}, "dataset_id"
    )


def approx_item_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct invoices and buyers per item in the history window, shuffling one sketch per item and task.

    One row per item. The ``purchases`` count is exact, and neither estimate exceeds it.
    """
    history_df = PurchaseStudy.read(spark, data_dir, settings).rows("history")
    return history_df.groupBy("stock_code").agg(
        count("*").alias("purchases"),
        _approx_distinct_per_item("invoice_no").alias("approx_invoices"),
        _approx_distinct_per_item("customer_id").alias("approx_buyers"),
    )
