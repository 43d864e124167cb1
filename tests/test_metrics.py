from __future__ import annotations

from math import log2

import numpy as np
import pytest
from hypothesis import settings

from cartrank.functions.frames import create_small_df
from cartrank.operators.curves import compute_auc
from cartrank.operators.ranking_metrics import (
    compute_customer_metrics,
    compute_table_hits,
)
from cartrank.operators.sampling import explode_labeled_pairs
from cartrank.plans import estimates
from cartrank.plans.datasets import read_interactions


def test_ranking_metrics_match_hand_computed_values(spark):
    recommendations = {"partial": "abc", "perfect": "abca", "no_purchases": "a"}
    purchased_items = {"partial": "bxb", "perfect": "cba", "no_list": "a"}
    rec_rows = [
        (customer, rank, item)
        for customer, items in recommendations.items()
        for rank, item in enumerate(items, start=1)
    ]
    purchase_rows = [
        (customer, item)
        for customer, items in purchased_items.items()
        for item in items
    ]
    hits_df = compute_table_hits(
        create_small_df(
            spark, rec_rows, "customer_id string, rec_rank int, stock_code string"
        ),
        create_small_df(spark, purchase_rows, "customer_id string, stock_code string"),
        depth=10,
    )
    metrics = {
        (row.customer_id, row.k): row[4:]
        for row in compute_customer_metrics(hits_df, depths=(3, 10)).collect()
    }
    assert {customer for customer, _ in metrics} == set(purchased_items)
    assert metrics["partial", 3] == pytest.approx(
        (1 / 3, 1 / 2, 1, 1 / 4, (1 / log2(3)) / (1 + 1 / log2(3)))
    )
    assert metrics["perfect", 10] == pytest.approx((0.3, 1, 1, 1, 1))
    assert metrics["no_list", 10] == (0, 0, 0, 0, 0)


def _compute_curve_areas(spark, scores, labels):
    """Compute ROC and PR AUC for one curve, batched between two others to check that curves stay independent."""
    schema = "score double, label int"
    other_df = create_small_df(spark, [(0.5, 1), (0.7, 0)], schema)
    target_df = create_small_df(spark, zip(scores, labels), schema)
    areas = compute_auc({"before": other_df, "own": target_df, "after": other_df})
    assert areas["before"] == areas["after"] == (2, 1, 0, 0.5)
    return areas["own"]


def test_auc_matches_reference_formulas(spark, uncoalesced):
    rng = np.random.default_rng(0)
    scores = np.round(rng.random(900), 2) * (rng.random(900) > 1 / 3)
    labels = (rng.random(900) < 0.05 + scores / 3).astype(int)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    average_precision = np.mean([labels[scores >= score].mean() for score in positives])
    assert _compute_curve_areas(spark, scores, labels) == pytest.approx(
        (900, len(positives), roc_auc, average_precision)
    )


@pytest.mark.parametrize(("labels", "pr_auc"), [([1, 1], 1), ([0, 0], 0), ([], 0)])
def test_auc_with_single_class_or_empty_input(spark, labels, pr_auc):
    assert _compute_curve_areas(spark, [0.2, 0.9], labels) == (
        len(labels),
        sum(labels),
        0.5,
        pr_auc,
    )


def test_dataset_estimates_are_within_error_bounds(spark, odd_dir):
    interactions = {
        name: df.toPandas() for name, df in read_interactions(spark, odd_dir).items()
    }
    for row in estimates.approx_time_cutoffs(spark, odd_dir).collect():
        times = interactions[row.dataset_id].time_value
        quantile = {"t1": 0.70, "t2": 0.85}[row.cutoff_name]
        assert row.interactions == len(times) and (times == row.cutoff).any()
        assert (times < row.cutoff).sum() <= (quantile + 0.001) * len(times) + 1
        assert (times <= row.cutoff).sum() >= (quantile - 0.001) * len(times) - 1
    for row in estimates.approx_dataset_cards(spark, odd_dir).collect():
        pairs = interactions[row.dataset_id][
            ["customer_id", "stock_code"]
        ].drop_duplicates()
        assert row[2:] == pytest.approx((*pairs.nunique(), len(pairs)), rel=0.02)


def test_item_reach_estimates_are_close_to_exact_counts(spark, odd_dir, study):
    exact_counts = (
        study.rows("history")
        .toPandas()
        .groupby("stock_code")[["invoice_no", "customer_id"]]
        .nunique()
    )
    rows = estimates.approx_item_reach(spark, odd_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        assert row[2:] == pytest.approx(
            tuple(exact_counts.loc[row.stock_code]), rel=0.05
        )
