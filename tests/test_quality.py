"""Test minimum model quality with default settings on datasets with a few hundred test customers."""

from __future__ import annotations

import numpy as np
import pytest

from cartrank.models import embeddings
from cartrank.operators.curves import compute_auc
from cartrank.operators.ranking_metrics import compute_list_hits, mean_metrics_at_k
from cartrank.plans.study import PurchaseStudy


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def study(spark, data_dir):
    return PurchaseStudy.read(spark, data_dir)


def _recall_at_10(recs_df) -> float:
    return compute_list_hits(recs_df).agg(*mean_metrics_at_k(10, "recall")).first()[0]


def _random_baseline_recall(study) -> float:
    candidate_recall = (
        study.customers("test")
        .selectExpr("avg(size(test_ranks) / test_items)")
        .first()[0]
    )
    return candidate_recall * 10 / len(study.candidates)


def test_default_forest_roc_auc_beats_random_baseline(study):
    assert (
        compute_auc({"forest": study.fit_forest().score(study.test_matrix)})[
            "forest"
        ].roc_auc
        > 0.55
    )


def test_forward_forest_recall_beats_popularity_baseline(study):
    baseline = _recall_at_10(study.popularity.recommend(study.customers("test"), 10))
    assert (
        _recall_at_10(study.forest_lists(study.fit_forward_forest())) >= 1.5 * baseline
    )


def test_sharded_two_tower_loss_beats_constant_baseline(study, monkeypatch):
    original_fn = embeddings._untrained_shards
    shard_counts = []
    monkeypatch.setattr(
        embeddings,
        "_untrained_shards",
        lambda df, n: shard_counts.append(n) or original_fn(df, n),
    )
    rows = (
        study.fit_two_tower(study.settings.seed)
        .score_ranks(study.labeled("train"))
        .collect()
    )
    scores = np.concatenate([row.scores for row in rows])
    labels = np.concatenate([np.isin(row.ranks, row.positives) for row in rows])
    model_loss, baseline_loss = (
        -np.log(np.where(labels, prob, 1 - prob)).mean()
        for prob in (scores, labels.mean())
    )
    assert shard_counts == [4] and model_loss < baseline_loss


def test_factor_model_personalizes_recommendations_and_beats_random_baseline(study):
    recs_df = study.fit_factor_model(study.settings.seed).recommend(
        study.customers("test"), 10
    )
    assert recs_df.filter("NOT is_fallback").select("ranks").distinct().count() > 100
    assert _recall_at_10(recs_df) >= 2 * _random_baseline_recall(study)
