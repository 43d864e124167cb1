from __future__ import annotations

import numpy as np
import pytest

from cartrank.functions.frames import create_small_df
from cartrank.llm import neighbours
from cartrank.llm.cross_polytope import CrossPolytopeLsh, hadamard_transform
from cartrank.llm.neighbours import find_nearest_neighbours
from tests.llm.builders import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def search(spark, rows, query_filter="vec_id % 50 = 0", **options):
    vectors_df = with_clashing_columns(create_small_df(spark, rows, VECTOR_SCHEMA))
    return find_nearest_neighbours(
        vectors_df, vectors_df.filter(query_filter), **options
    )


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    np.testing.assert_allclose(hadamard_transform(np.eye(16)[:, :5]), matrix[:, :5])


def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets():
    lsh = CrossPolytopeLsh.draw(8, tables=2, bits=6, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, 8))
    probed_buckets = lsh.cells(vectors, 1000)
    np.testing.assert_array_equal(probed_buckets[:, ::64], lsh.cells(7 * vectors))
    assert (np.sort(probed_buckets) == np.arange(128)).all()


def test_recall_against_brute_force_with_oversized_buckets_and_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 60)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.1, 9, (6000, 1))
    vectors[4000:] = vectors[3999]
    result = search(spark, enumerate(vectors.tolist()))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = result.rows.orderBy("query_id", "rank").collect()
    recalls = []
    assert [(row.query_id, row.rank) for row in rows] == [
        (q, rank) for q in range(0, 6000, 50) for rank in range(1, 6)
    ]
    for start in range(0, len(rows), 5):
        query_id, neighbour_ids = rows[start].query_id, [
            row.vec_id for row in rows[start : start + 5]
        ]
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-similarities, kind="stable")
            if vec_id != query_id
        ]
        assert neighbour_ids == sorted(neighbour_ids, key=exact_ranking.index)
        assert [row.score for row in rows[start : start + 5]] == pytest.approx(
            similarities[neighbour_ids], abs=1e-14
        )
        recalls.append(len(set(neighbour_ids) & set(exact_ranking[:5])) / 5)
    assert np.mean(recalls[:80]) >= 0.9 and min(recalls[80:]) == 1
    assert (
        result.sampled_recall == pytest.approx(np.mean(recalls)) and result.probes < 8
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [5.0]),
        (4, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, *zip(range(50, 500, 50), invalid_vectors), (None, [1.0, 0.0])]
    actual = search(spark, rows, recall=0.0, tables=1).rows.orderBy("rank").collect()
    assert list(map(tuple, actual)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, 0.0),
        (0, 4, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    assert search(spark, rows).rows.isEmpty()
