from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from cartrank.operators.sampling import sample_without_replacement
from cartrank.plans import splits
from cartrank.plans.artifacts import OutputValidationError
from cartrank.plans.study import PurchaseStudy
from cartrank.settings import CandidatePolicy, Settings
from tests.builders import FAST_SETTINGS, collect_by_key, item_sets


def test_sampling_without_replacement_is_proportional_to_remaining_weights(spark):
    weights, trials = {1: 1.0, 3: 3.0, 4: 6.0}, 30_000
    sample_col = sample_without_replacement(
        xxhash64("id"), lit([2]), np.array([1.0, 50.0, 3.0, 6.0]), 2
    )
    observed = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample_col).collect()
    )
    assert set(observed) == set(permutations(weights, 2))
    for (first, second), count in observed.items():
        expected = (
            trials * weights[first] / 10 * weights[second] / (10 - weights[first])
        )
        assert abs(count - expected) < 4 * expected**0.5


@pytest.mark.parametrize(("excluded", "pool"), [([2], [1, 3]), ([1, 2, 3], [])])
def test_returns_entire_pool_when_smaller_than_sample_size(spark, excluded, pool):
    sample_col = sample_without_replacement(
        xxhash64("id"), lit(excluded), np.ones(3), 5
    )
    assert sorted(spark.range(1).select(sample_col).first()[0]) == pool


def test_sampling_depends_on_seed_but_not_on_partitioning(study):
    def sample_negatives(purchases_df, settings):
        labeled_df = PurchaseStudy(purchases_df, study.split, settings).labeled("test")
        return dict(labeled_df.select("customer_id", "negatives").collect())

    original = sample_negatives(study.log, FAST_SETTINGS)
    assert sample_negatives(study.log.repartition(5), FAST_SETTINGS) == original
    assert sample_negatives(study.log, replace(FAST_SETTINGS, seed=1)) != original


@pytest.mark.parametrize(
    ("query", "window", "count"),
    [
        (splits.negatives_uniform, "test", 50),
        (splits.negatives_popularity_biased, "train", 30),
    ],
)
def test_negatives_are_sampled_from_pool_at_expected_rates(
    spark, odd_dir, study, query, window, count
):
    is_biased = query is splits.negatives_popularity_biased
    codes = study.candidates.codes
    weights = np.array(
        study.candidates.train_purchases if is_biased else [1] * len(codes), float
    )
    purchased_items = item_sets(study, window)
    samples = collect_by_key(query(spark, odd_dir), "customer_id", "draw")
    assert set(samples) == set(purchased_items)

    observed = np.zeros(len(codes))
    expected = np.zeros(len(codes))
    for customer, rows in samples.items():
        pool_weights = weights * [
            code not in purchased_items[customer] for code in codes
        ]
        assert [row.draw for row in rows] == list(range(1, count + 1))
        assert {row.pool_size for row in rows} == {np.count_nonzero(pool_weights)}
        assert not is_biased or {row.pool_weight for row in rows} == {
            pool_weights.sum()
        }
        for index in (codes.index(row.stock_code) for row in rows):
            assert pool_weights[index]
            expected += pool_weights / pool_weights.sum()
            observed[index] += 1
            pool_weights[index] = 0
    assert (np.abs(observed - expected) <= 6 * np.sqrt(expected) + 6).all()


def test_labeled_pairs_order_candidate_positives_before_negatives(
    spark, odd_dir, study
):
    pairs_df = splits.labeled_pairs(spark, odd_dir)
    train_customers = set(item_sets(study, "train"))
    for window, n_negatives in {"train": 30, "validation": 30, "test": 50}.items():
        purchased_items = item_sets(study, window)
        by_customer = collect_by_key(
            pairs_df.filter(col("split_name") == window), "customer_id", "pair_no"
        )
        assert set(by_customer) == (
            set(purchased_items) & train_customers
            if window == "validation"
            else set(purchased_items)
        )
        for customer, rows in by_customer.items():
            positives = [
                code
                for code in study.candidates.codes
                if code in purchased_items[customer]
            ]
            codes = [row.stock_code for row in rows]
            assert [row.pair_no for row in rows] == list(range(1, len(rows) + 1))
            assert [row.label for row in rows] == [1] * len(positives) + [
                0
            ] * n_negatives
            assert codes[: len(positives)] == positives and len(set(codes)) == len(
                codes
            )


def test_too_few_candidates_raises_validation_error(spark, odd_dir):
    strict_settings = Settings(
        candidates=CandidatePolicy(size=4000, minimum=4000, maximum=4000)
    )
    with pytest.raises(OutputValidationError, match="candidates"):
        splits.candidate_universe(spark, odd_dir, settings=strict_settings)
