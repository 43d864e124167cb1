from __future__ import annotations

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from cartrank.functions.frames import create_small_df
from cartrank.models.forest import Forest, ForestRanker, model_inputs, score_forests
from cartrank.models.forest_training import TrainingSet, fit_forest
from cartrank.models.lists import top_k_from_scores
from cartrank.models.trees import SMALL_TREE_NODES
from cartrank.operators.features import FEATURES
from cartrank.settings import ForestGrid, ForestSpec
from tests.compare import assert_same_rows

FEATURE_COLUMNS = ("signal", "noise", "constant")
SPEC = ForestSpec(trees=30, max_depth=4, grove_trees=25)


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(0)
    rows = [
        (f"c{i % 40}", i, int(rng.random() < signal**3), signal, noise, 1.0)
        for i, (signal, noise) in enumerate(rng.random((600, 2)))
    ]
    base_schema = "customer_id string, cand_rank int, label int"
    return create_small_df(
        spark, rows, f"{base_schema}, signal double, noise double, constant double"
    )


@pytest.fixture(scope="module")
def grown(matrix):
    with TrainingSet(matrix, FEATURE_COLUMNS, SPEC.max_pairs, seed=1) as training_set:
        model_paths = training_set.grow(SPEC)
        return model_paths, training_set.forest_of(model_paths, SPEC)


def _max_score_difference(first: Forest, second: Forest, matrix) -> float:
    return first.differences(second, matrix).agg(F.max("difference")).first()[0]


def test_scores_and_importances_match_spark_ml(spark, matrix, grown):
    model_paths, forest = grown
    models = [RandomForestClassificationModel.load(path) for path in model_paths]
    tree_counts = [model.getNumTrees for model in models]
    vectors_df = matrix.withColumn(
        "features", array_to_vector(model_inputs(FEATURE_COLUMNS))
    )
    scores = [
        model.transform(vectors_df).select(vector_to_array("probability")[1]).toPandas()
        for model in models
    ]
    importances = [model.featureImportances.toArray() for model in models]

    assert len(models) > 1 and sum(tree_counts) == len(forest.tree_sizes) == SPEC.trees
    assert list(forest.score(matrix).toPandas().score) == pytest.approx(
        np.average(scores, 0, tree_counts).ravel()
    )
    assert list(forest.importances().values()) == pytest.approx(
        np.average(importances, 0, tree_counts)
    )
    assert (
        forest.importances()["signal"] > 0.6 and forest.importances()["constant"] == 0
    )


def test_multi_pass_scoring_matches_single_pass_with_one_broadcast_at_a_time(
    matrix, grown, monkeypatch
):
    forest = grown[1]
    original_broadcast = SparkContext.broadcast
    broadcasts = []

    def broadcast_with_release_check(*args):
        assert not any(previous._jbroadcast.isValid() for previous in broadcasts)
        broadcasts.append(original_broadcast(*args))
        return broadcasts[-1]

    expected_df = forest.score(matrix)
    monkeypatch.setattr(SparkContext, "broadcast", broadcast_with_release_check)
    assert_same_rows(
        replace(forest, nodes_per_pass=sum(forest.tree_sizes.values()) // 3).score(
            matrix
        ),
        expected_df,
    )
    assert len(broadcasts) == 3


def test_single_pass_forests_share_a_scan_without_changing_scores(matrix, grown):
    full_forest = grown[1]
    forests = [
        full_forest,
        replace(full_forest, nodes=full_forest.nodes.where("tree < 7")),
        replace(full_forest, nodes_per_pass=400),
    ]
    scored_dfs = score_forests(forests, matrix)
    assert (
        set(scored_dfs[0].inputFiles())
        == set(scored_dfs[1].inputFiles())
        != set(scored_dfs[2].inputFiles())
    )
    for forest, scored_df in zip(forests, scored_dfs, strict=True):
        assert_same_rows(scored_df, forest.score(matrix).select(scored_df.columns))


def test_save_load_round_trip_preserves_scores(spark, matrix, grown, tmp_path):
    forest, path = grown[1], str(tmp_path / "forest")
    assert not Forest.is_saved(spark, path)
    forest.save(path)
    loaded = Forest.load(spark, path)
    assert (loaded.features, loaded.classes, loaded.spec) == (
        FEATURE_COLUMNS,
        (0, 1),
        SPEC,
    )
    assert _max_score_difference(forest, loaded, matrix) == 0


def test_forest_depends_on_seed_and_not_on_partitioning(matrix, grown):
    assert (
        _max_score_difference(
            grown[1],
            fit_forest(matrix.repartition(7), FEATURE_COLUMNS, SPEC, seed=1),
            matrix,
        )
        == 0
    )
    assert (
        _max_score_difference(
            grown[1], fit_forest(matrix, FEATURE_COLUMNS, SPEC, seed=2), matrix
        )
        > 0
    )


@pytest.mark.parametrize(("balanced", "prior"), [(True, 0.5), (False, 0.25)])
def test_class_balancing_weights_both_labels_equally(matrix, balanced, prior):
    baseline_forest = fit_forest(
        matrix, ["constant"], ForestSpec(trees=20, balanced=balanced), seed=1
    )
    assert baseline_forest.score(matrix).first().score == pytest.approx(prior, abs=0.05)


def test_number_of_fits_is_independent_of_data(matrix, grown):
    separable_df = matrix.withColumn("signal", col("label").cast("double"))
    larger_df = matrix.withColumn(
        "customer_id", explode(expr("transform(sequence(1, 40), n -> string(n))"))
    )
    for df in (separable_df, larger_df, matrix.limit(5)):
        with TrainingSet(df, FEATURE_COLUMNS, SPEC.max_pairs, seed=1) as training_set:
            assert len(training_set.grow(SPEC)) == len(grown[0]) == 2


@pytest.mark.parametrize(("max_pairs", "used"), [(600, 600), (599, 585), (100, 90)])
def test_max_pairs_samples_whole_customers_regardless_of_partitioning(
    matrix, max_pairs, used
):
    original, repartitioned = (
        TrainingSet(df, FEATURE_COLUMNS, max_pairs, seed=1)
        for df in (matrix, matrix.repartition(7))
    )
    assert (
        original.pairs == used and original.label_counts == repartitioned.label_counts
    )


def test_unknown_model_layout_raises_clear_error(spark, matrix, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "data"))
    with pytest.raises(RuntimeError, match="unknown layout"):
        TrainingSet(matrix, FEATURE_COLUMNS, SPEC.max_pairs, seed=1).forest_of(
            [str(tmp_path)], SPEC
        )


def test_param_grid_is_numbered_with_tree_count_varying_fastest():
    specs = ForestGrid().specs()
    settings = [
        (spec.max_depth, spec.max_features, spec.min_leaf, spec.trees)
        for spec in specs.values()
    ]
    assert list(specs) == list(range(1, 37))
    assert settings == list(
        product((None, 12, 20), ("sqrt", "0.5"), (1, 2, 5), (200, 400))
    )


def test_deep_tree_scores_match_spark_ml(matrix):
    spec = ForestSpec(trees=4, max_depth=9, min_leaf=1)
    with TrainingSet(matrix, FEATURE_COLUMNS, SPEC.max_pairs, seed=1) as training_set:
        (model_path,) = training_set.grow(spec)
    forest = training_set.forest_of([model_path], spec)
    model = RandomForestClassificationModel.load(model_path)
    assert max(forest.tree_sizes.values()) > SMALL_TREE_NODES
    scored_df = model.transform(
        forest.score(matrix).withColumn(
            "features", array_to_vector(model_inputs(FEATURE_COLUMNS))
        )
    )
    actual, expected = zip(
        *scored_df.select("score", vector_to_array("probability")[1]).collect()
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("passes", [1, 3])
def test_deep_tree_ranking_matches_full_grid_scoring(study, passes):
    forest = fit_forest(
        study.validation_matrix,
        FEATURES,
        ForestSpec(trees=4, max_depth=9, min_leaf=1),
        seed=1,
    )
    tree_sizes = forest.tree_sizes.values()
    features = study.scoring_features
    forest = replace(forest, nodes_per_pass=sum(tree_sizes) // passes + 1)
    assert len(forest.passes) == passes and max(tree_sizes) > SMALL_TREE_NODES
    customers_df = study.customers("test").select("customer_id")
    expected_df = top_k_from_scores(
        customers_df, forest.score(features.grid(customers_df)), 20
    )
    assert_same_rows(
        ForestRanker(forest, features).recommend(customers_df, 20), expected_df
    )
