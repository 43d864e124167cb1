from __future__ import annotations

import numpy as np
from pyspark.sql.functions import inline

from cartrank.models import forest_training
from cartrank.operators.features import FEATURES, PAIR_TOTALS
from cartrank.operators.labeled_pairs import unpack_labels
from tests.builders import FAST_SETTINGS
from tests.shop import shop


def test_unpacked_features_and_labels_match_feature_matrix(spark):
    pairs = shop(spark).test_pairs
    packed = (
        pairs.customers.orderBy("customer_id")
        .select(pairs.packed())
        .toArrow()[0]
        .combine_chunks()
    )
    matrix = pairs.matrix.orderBy("customer_id", "pair_no").toArrow()
    offset = len(packed[0]["wanted"])
    unpacked = pairs.unpacker()(packed[1:])
    assert set(unpacked) == set(FEATURES)
    for name, (values, index) in unpacked.items():
        np.testing.assert_array_equal(
            values[index], np.float32(matrix[name])[offset:], name
        )
    np.testing.assert_array_equal(
        unpack_labels(packed[1:]), matrix["label"].to_numpy()[offset:]
    )
    assert pairs.label_counts() == dict(enumerate(np.bincount(matrix["label"])))


def test_training_on_packed_customer_rows_produces_same_forest(spark, monkeypatch):
    study = shop(spark)
    original_fn = forest_training._binned_blocks
    input_dfs = []
    expected = forest_training.fit_forest(
        study.validation_matrix, FEATURES, FAST_SETTINGS.forest, FAST_SETTINGS.seed
    )
    monkeypatch.setattr(forest_training, "BLOCK_PAIRS", 100)
    monkeypatch.setattr(
        forest_training,
        "_binned_blocks",
        lambda *args: input_dfs.append(args[0]) or original_fn(*args),
    )
    assert sorted(study.fit_forward_forest().nodes.collect()) == sorted(
        expected.nodes.collect()
    )
    assert input_dfs[0].count() == study.labeled("validation").count()


def test_profiles_omit_derived_pair_features(spark):
    assert shop(spark).scoring_features.profiles.select(inline("bought")).columns == [
        "cand_rank",
        *PAIR_TOTALS,
    ]
