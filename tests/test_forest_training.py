from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from cartrank.functions.frames import create_small_df
from cartrank.models import forest_training
from cartrank.models.forest_training import TrainingSet, fit_forest
from cartrank.models.tree_splits import (
    NUM_BINS,
    OpenNode,
    SplitRules,
    bin_edges,
    pack_block,
)
from cartrank.settings import DEFAULTS, ForestSpec

FEATURE_COLUMNS = ("coarse", "fine", "noise")
DEEP_FOREST_SPEC = ForestSpec(trees=3, max_depth=20, min_leaf=1)


@pytest.fixture(scope="module")
def matrix(spark):
    """Build a training matrix with many duplicate feature values and noisy labels that force deep trees."""
    rng = np.random.default_rng(0)
    rows = [
        (
            f"c{i % 50}",
            i,
            int(rng.random() < (coarse + fine) / 60),
            float(coarse),
            float(fine),
            noise / 2,
        )
        for i, (coarse, fine, noise) in enumerate(
            rng.integers((4, 50, 6), size=(1500, 3))
        )
    ]
    base_schema = "customer_id string, cand_rank int, label int"
    return create_small_df(
        spark, rows, f"{base_schema}, coarse double, fine double, noise double"
    )


def _count_spark_jobs(spark, job_group: str, action) -> int:
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_deep_trees_do_not_run_a_job_per_level(spark, matrix):
    with TrainingSet(
        matrix, FEATURE_COLUMNS, DEEP_FOREST_SPEC.max_pairs, seed=1
    ) as training_set:
        assert (
            0
            < _count_spark_jobs(
                spark, "deep trees", lambda: training_set.fit(DEEP_FOREST_SPEC)
            )
            <= 6
        )


@pytest.mark.parametrize("spec", [DEFAULTS.forest, DEFAULTS.replication_forest])
def test_training_set_is_not_downsampled_by_default(spark, spec):
    df = spark.range(2_100_000).selectExpr(
        "string(id div 50) AS customer_id",
        "int(id % 50) AS cand_rank",
        "int(id % 2) AS label",
        "double(id) AS size",
    )
    assert TrainingSet(df, ["size"], spec.max_pairs, seed=1).pairs == 2_100_000


def test_forest_is_independent_of_partitioning_and_batch_sizes(matrix, monkeypatch):
    expected = sorted(
        fit_forest(matrix, FEATURE_COLUMNS, DEEP_FOREST_SPEC, seed=1).nodes.collect()
    )
    original_branches = forest_training._branches
    branch_nodes = []
    for name, value in {
        "BRANCH_ROWS": 300,
        "BLOCK_PAIRS": 100,
        "NODES_PER_SCAN": 5,
    }.items():
        monkeypatch.setattr(forest_training, name, value)
    monkeypatch.setattr(
        forest_training,
        "_branches",
        lambda *args: branch_nodes.extend(args[-1]) or original_branches(*args),
    )
    assert (
        sorted(
            fit_forest(
                matrix.repartition(3), FEATURE_COLUMNS, DEEP_FOREST_SPEC, seed=1
            ).nodes.collect()
        )
        == expected
    )
    assert (
        max(node.most_rows for node in branch_nodes) <= 300
        and max(len(node.path) for node in branch_nodes) > 1
    )


def test_each_split_maximizes_gain_over_sampled_features():
    rng = np.random.default_rng(2)
    cells = rng.integers((NUM_BINS, NUM_BINS, 3, 1, 2), size=(300, 5)).T.astype(
        np.uint8
    )
    bootstrap_counts = rng.integers(1, 4, 300).astype(float)
    class_weights = (0.7, 1.9)
    rules = SplitRules(
        features=4,
        tried=2,
        min_leaf=3,
        max_depth=6,
        weights=class_weights,
        tree_seeds=np.array([5]),
    )

    def weighted_gini(mask: np.ndarray) -> float:
        weighted_counts = (
            np.bincount(cells[-1, mask], bootstrap_counts[mask], 2) * class_weights
        )
        return 2 * weighted_counts.prod() / weighted_counts.sum()

    node_masks = {1: np.ones(300, bool)}
    for key, feature, split_bin, gain, label_counts in np.sort(
        rules.branch(OpenNode(0, 1, (), 300), cells, bootstrap_counts)
    ):
        mask, split_gains = node_masks.pop(key), {}
        for sampled_feature in (
            rules.tried_features(0, np.array([key]))[0] if key < 2**6 else ()
        ):
            for edge in range(NUM_BINS):
                child_masks = mask & (cells[sampled_feature] <= edge), mask & (
                    cells[sampled_feature] > edge
                )
                if (
                    min(
                        bootstrap_counts[child_mask].sum() for child_mask in child_masks
                    )
                    >= 3
                ):
                    split_gains[sampled_feature, edge] = weighted_gini(mask) - sum(
                        map(weighted_gini, child_masks)
                    )
        assert list(label_counts) == list(
            np.bincount(cells[-1, mask], bootstrap_counts[mask], 2)
        )
        assert gain * (label_counts @ class_weights) == pytest.approx(
            max(split_gains.values(), default=0), abs=1e-9
        )
        if gain:
            assert split_gains[feature, split_bin] == pytest.approx(
                max(split_gains.values())
            )
            goes_right = cells[feature] > split_bin
            node_masks |= {2 * key: mask & ~goes_right, 2 * key + 1: mask & goes_right}
    assert not node_masks and key >= 2**6


def test_duplicate_pairs_are_stored_once_and_bootstrapped_independently():
    rng = np.random.default_rng(3)
    seeds = rng.integers(2**63, size=40_000)
    roots = [OpenNode(tree, 1, (), 40_000) for tree in (0, 1)]
    rules = SplitRules(2, 1, 1, 1, (1.0, 1.0), rng.integers(2**63, size=2))
    distinct_cells = np.array(
        [*np.divmod(np.arange(40_000), 200), np.zeros(40_000)], np.uint8
    )
    pair_counts = [
        counts
        for _, counts, _ in rules.drawn_pairs(
            roots, **pack_block(distinct_cells, seeds)
        )
    ]
    merged_counts = [
        list(counts)
        for _, counts, _ in rules.drawn_pairs(
            roots, **pack_block(0 * distinct_cells, seeds)
        )
    ]
    assert merged_counts == [[counts.sum()] for counts in pair_counts]
    assert np.mean(pair_counts) == pytest.approx(1, abs=0.02) and np.cov(
        pair_counts
    ) == pytest.approx(np.eye(2), abs=0.03)


def test_dominant_value_gets_its_own_bin():
    edges = bin_edges(np.append(np.arange(1000), np.full(3000, 500)))
    assert len(edges) < NUM_BINS and {499.5, 500.5} <= set(edges)


def test_single_class_input_produces_single_leaf_trees(matrix):
    forest = fit_forest(
        matrix.filter("label = 1"),
        FEATURE_COLUMNS,
        replace(DEEP_FOREST_SPEC, trees=2),
        seed=1,
    )
    assert [(row.node, row.value) for row in forest.nodes.collect()] == [(0, 1.0)] * 2


def test_scans_are_shared_across_trees(spark, matrix):
    spec = ForestSpec(trees=400, max_depth=2, max_features="0.5")
    with TrainingSet(matrix, FEATURE_COLUMNS, spec.max_pairs, seed=1) as training_set:
        assert (
            0
            < _count_spark_jobs(spark, "many trees", lambda: training_set.fit(spec))
            <= 6
        )


@pytest.mark.parametrize("size", [1, 90_000])
def test_batched_root_counts_match_per_tree_counts(size):
    rng = np.random.default_rng(4)
    groups = rng.integers(NUM_BINS, size=(3, 40))[:, rng.integers(40, size=size)]
    cells = np.vstack(
        [groups, rng.integers(NUM_BINS, size=(3, size)), rng.random(size) < 0.5]
    ).astype(np.uint8)
    # Use enough duplicate pairs that their summed bootstrap counts would overflow 16 bits.
    cells[:, 15_000:] = 1
    block = pack_block(cells, rng.integers(2**63, size=size))
    trees = np.arange(2, 45)
    rules = SplitRules(6, 3, 1, 5, (1.0, 1.0), rng.integers(2**63, size=45))
    tree_samples = rules.drawn_pairs(
        [OpenNode(tree, 1, (), size) for tree in trees], **block
    )
    expected = [
        [
            np.bincount(
                tree_cells[-1] * NUM_BINS + tree_cells[feature], counts, 2 * NUM_BINS
            )
            for feature in features
        ]
        for features, (tree_cells, counts, _) in zip(
            rules.tried_features(trees, 1), tree_samples
        )
    ]
    assert np.array_equal(
        rules.root_counts(trees, **block).reshape(len(trees), 3, -1), expected
    )


def test_single_scan_training_with_few_features_produces_same_forest(
    matrix, monkeypatch
):
    with TrainingSet(
        matrix, FEATURE_COLUMNS, DEEP_FOREST_SPEC.max_pairs, seed=1
    ) as training_set:
        with monkeypatch.context() as patch:
            patch.setattr(
                forest_training,
                "_split_in_place",
                lambda *_: pytest.fail("a level was scanned on its own"),
            )
            single_scan_nodes = sorted(
                training_set.fit(DEEP_FOREST_SPEC).nodes.collect()
            )
        monkeypatch.setattr(forest_training, "TALLY_CELLS", 0)
        assert single_scan_nodes == sorted(
            training_set.fit(DEEP_FOREST_SPEC).nodes.collect()
        )
