"""Test data builders and lightweight settings for fast tests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cartrank.functions.frames import create_small_df
from cartrank.operators.cleaning import PURCHASE_COLUMNS
from cartrank.plans.study import Study
from cartrank.settings import AlsSpec, EmbeddingSpec, ForestGrid, ForestSpec, Settings

START = datetime(2024, 1, 1)

FAST_SETTINGS = Settings(
    forest=ForestSpec(trees=12, max_depth=5),
    forest_grid=ForestGrid(
        max_depth=(0, 1), max_features=("sqrt",), min_leaf=(2,), trees=(4, 8)
    ),
    replication_forest=ForestSpec(trees=6, max_depth=4, balanced=False),
    als=AlsSpec(factors=6, sweeps=2),
    two_tower=EmbeddingSpec(passes=2),
    factor_model=EmbeddingSpec(passes=2, learning_rate=0.02),
)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


def purchases(
    spark: SparkSession, lines: Iterable[tuple[str, str, str, float]]
) -> DataFrame:
    """Build purchases with quantity 2 and unit price 1.5 from (invoice, customer, item, day offset) tuples."""
    rows = [
        (invoice, item, None, 2, day(offset), 1.5, customer, 3.0)
        for invoice, customer, item, offset in lines
    ]
    return create_small_df(spark, rows, PURCHASE_COLUMNS)


def collect_by_key(df: DataFrame, key: str, order_by: str) -> dict[object, list[Row]]:
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return dict(groups)


def item_sets(study: Study, window: str) -> dict[str, set[str]]:
    """Return each customer's set of items in a window, computed directly from the purchase log."""
    items_by_customer = defaultdict(set)
    for customer, item in (
        study.rows(window).select("customer_id", "stock_code").collect()
    ):
        items_by_customer[customer].add(item)
    return items_by_customer


def count_matrix(study: Study) -> tuple[list[str], np.ndarray]:
    """Return the customers who bought a candidate in the history window, and their dense purchase count matrix."""
    item_index = {code: index for index, code in enumerate(study.candidates.codes)}
    counts_by_customer = defaultdict(lambda: np.zeros(len(item_index)))
    for customer, item in (
        study.rows("history").select("customer_id", "stock_code").collect()
    ):
        if item in item_index:
            counts_by_customer[customer][item_index[item]] += 1
    return list(counts_by_customer), np.array(list(counts_by_customer.values()))
