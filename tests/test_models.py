from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from cartrank.models.embeddings import EmbeddingScorer, _adam_step
from cartrank.models.forest import ForestRanker
from cartrank.models.networks import FactorInteraction, TwoTower, sigmoid
from cartrank.operators.ranking_metrics import compute_list_hits, mean_metrics_at_k
from cartrank.plans import comparison
from cartrank.plans.study import PurchaseStudy
from cartrank.settings import EmbeddingSpec, ForestSpec, Settings
from tests.builders import FAST_SETTINGS, collect_by_key, item_sets


def _assert_recommendations_match_scores(
    recs_df, study, scores: dict[str, np.ndarray]
) -> None:
    """Assert that each test customer gets their top 10 items by score, or the first 10 candidates if unscored."""
    codes = study.candidates.codes
    by_customer = collect_by_key(recs_df, "customer_id", "rec_rank")
    assert set(by_customer) == set(item_sets(study, "test"))
    for customer, rows in by_customer.items():
        item_indices = [codes.index(row.stock_code) for row in rows]
        assert {row.is_fallback for row in rows} == {customer not in scores}
        if customer in scores:
            assert [row.score for row in rows] == pytest.approx(
                scores[customer][item_indices], abs=1e-6
            )
            assert [row.score for row in rows] == pytest.approx(
                np.sort(scores[customer])[::-1][:10], abs=1e-6
            )
        else:
            assert item_indices == list(range(10)) and {row.score for row in rows} == {
                None
            }


@pytest.mark.parametrize(
    "network", [TwoTower(3, hidden_units=5, dropout=0), FactorInteraction(3, penalty=0)]
)
def test_loss_gradients_match_finite_differences(network):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in network.initial_weights(rng).items()
    }
    embeddings = {
        side: rng.normal(0, 0.3, (6, network.row_width))
        for side in ("customer", "item")
    }
    labels = np.array([1, 0, 0, 1, 1, 0])

    def compute_loss() -> float:
        customer_vectors, item_vectors = (
            network.vectors(weights, side, embeddings[side]) for side in embeddings
        )
        return -np.log(
            sigmoid((customer_vectors * item_vectors).sum(axis=1) * (2 * labels - 1))
        ).mean()

    gradients = network.gradients(weights, embeddings, labels, rng)
    for name, values in (weights | embeddings).items():
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[name][index], abs=1e-4
            ), name
            values[index] -= 1e-7


def test_in_place_adam_step_exactly_matches_reference_formulas():
    state = np.random.default_rng(0).random((5, 100), np.float32)
    weights, first_moment, second_moment, gradient, _ = state.copy()
    first_moment += (1 - 0.9) * (gradient - first_moment)
    second_moment += (1 - 0.999) * (gradient**2 - second_moment)
    weights -= 0.003 * first_moment / (np.sqrt(second_moment) + 1e-8)
    _adam_step(state, 0.003)
    assert np.array_equal(state[:3], [weights, first_moment, second_moment])


def test_sharded_training_beats_baseline_and_is_independent_of_partitioning(study):
    spec = EmbeddingSpec(passes=3, shard_pairs=1000)

    def fit_and_score(labels_df):
        scorer = EmbeddingScorer.fit(
            labels_df, len(study.candidates), TwoTower(spec.width), spec, seed=1
        )
        return (
            scorer.score_ranks(study.labeled("train")).orderBy("customer_id").collect()
        )

    rows = fit_and_score(study.train_labels)
    predictions = np.concatenate([row.scores for row in rows])
    labels = np.concatenate([np.isin(row.ranks, row.positives) for row in rows])

    def log_loss(probability):
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    assert len(labels) > 2 * spec.shard_pairs
    assert log_loss(predictions) < log_loss(labels.mean())
    repartitioned_predictions = np.concatenate(
        [row.scores for row in fit_and_score(study.train_labels.repartition(5))]
    )
    assert repartitioned_predictions == pytest.approx(predictions, abs=1e-4)


def test_latent_models_are_compared_on_the_same_customers(spark, odd_dir, study):
    rows = {
        row.model: row
        for row in comparison.latent_model_comparison(
            spark, odd_dir, FAST_SETTINGS
        ).collect()
    }
    assert len(rows) == 5 and {row.customers for row in rows.values()} == {
        len(item_sets(study, "test"))
    }
    assert (
        rows["popularity"].coverage_10,
        rows["popularity"].gini_10,
    ) == pytest.approx((0.01, 0.99))
    assert rows["svd"].gini_10 < 0.99


@pytest.fixture(scope="module")
def large_study(spark, data_root):
    return PurchaseStudy.read(
        spark,
        str(data_root / "sf0.01"),
        Settings(forest=ForestSpec(trees=40, max_depth=10)),
    )


@pytest.mark.parametrize(
    ("fit", "gain"),
    [
        pytest.param(lambda study: study.fit_svd(), 1.5, id="svd"),
        pytest.param(lambda study: study.fit_als(42), 1.5, id="als"),
        pytest.param(lambda study: study.fit_two_tower(42), 0.7, id="two_tower"),
        pytest.param(lambda study: study.fit_factor_model(42), 1.0, id="factor_model"),
        pytest.param(
            lambda study: ForestRanker(study.fit_forest(), study.scoring_features),
            1.0,
            id="forest",
        ),
        pytest.param(
            lambda study: ForestRanker(
                study.fit_forward_forest(), study.scoring_features
            ),
            1.5,
            id="forward",
        ),
    ],
)
def test_held_out_recall_relative_to_popularity(large_study, fit, gain):
    def recall(model) -> float:
        return (
            compute_list_hits(model.recommend(large_study.customers("test"), 10))
            .agg(*mean_metrics_at_k(10, "recall"))
            .first()[0]
        )

    assert recall(fit(large_study)) > gain * recall(large_study.popularity)
