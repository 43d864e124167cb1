from __future__ import annotations

from dataclasses import replace

from tests.shop import shop


def test_scores_from_packed_customer_rows_match_feature_matrix_scores(spark):
    study = shop(spark)
    forest = study.fit_forward_forest()
    other_forest = study.fit_forest()
    pairs = study.test_pairs
    expected = sorted(forest.scored_pairs(pairs.matrix).collect())
    assert sorted(forest.scored_pairs(pairs).collect()) == expected
    differences = sorted(forest.differences(other_forest, pairs).collect())
    assert (
        differences == sorted(forest.differences(other_forest, pairs.matrix).collect())
        and differences[-1].difference > 0
    )

    multi_pass_forest = replace(
        forest, nodes_per_pass=sum(forest.tree_sizes.values()) // 2
    )
    actual = sorted(multi_pass_forest.pair_scores(pairs).collect())
    assert len(multi_pass_forest.passes) > 1 and [row[:3] for row in actual] == [
        row[:3] for row in expected
    ]
    assert (
        max(
            abs(actual_row.score - expected_row.score)
            for actual_row, expected_row in zip(actual, expected)
        )
        < 1e-12
    )
