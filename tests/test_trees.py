from __future__ import annotations

import numpy as np
import pytest

from cartrank.models.trees import Tree, pack_trees, sum_tree_probabilities


def _build_random_tree(
    rng: np.random.Generator, thresholds: np.ndarray, copies: int
) -> Tree:
    """Build an unbalanced tree on three features, with nodes numbered depth-first so siblings need not be adjacent."""
    nodes = []

    def add_node(depth: int) -> int:
        node_id = len(nodes)
        nodes.append((0, rng.random(), (node_id, node_id)))
        if depth < 3 or depth < 12 and rng.random() < 0.9:
            nodes[node_id] = (
                rng.integers(3),
                rng.choice(thresholds),
                (add_node(depth + 1), add_node(depth + 1)),
            )
        return node_id

    add_node(0)
    return Tree(*map(np.array, zip(*nodes)), copies)


@pytest.mark.parametrize("count", [1, 31, 32, 5000])
def test_packed_tree_scores_match_unpacked_including_at_thresholds(count):
    rng = np.random.default_rng(count)
    thresholds = np.arange(count) / 4 - 2
    trees = [_build_random_tree(rng, thresholds, copies) for copies in (1, 3)]
    features = [
        rng.choice([*thresholds, -9, 9999], shape)
        for shape in ((40, 1), (30,), (40, 30))
    ]
    expected = sum_tree_probabilities(trees, pack_trees([], 3), features)
    assert (
        sum_tree_probabilities([], pack_trees(trees, 3), features) == expected
    ).all()
