"""Flat-array representation of fitted decision trees, and executor-side batch inference."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A tree up to this size is cheaper to evaluate node by node than row by row.
SMALL_TREE_NODES = 63
# Approximate rows per batch when traversing larger trees, chosen so that a batch stays in the CPU cache.
WALK_ROWS = 16_384


class Tree(NamedTuple):
    """A decision tree stored as per-node ``feature``, ``value`` and ``children`` arrays, with the root at index 0.

    ``value`` is a split's threshold or a leaf's probability of label 1. Both children of a leaf point back to it.
    """

    feature: np.ndarray
    value: np.ndarray
    children: np.ndarray
    copies: int


class PackedTrees(NamedTuple):
    """Trees with each node bit-packed into one integer, so a traversal step takes two lookups and an addition.

    Each input is replaced by its rank among its feature's ``thresholds``. From high bits to low, a node stores its left
    child index, the number of representable ranks above its threshold, and its feature. Adding a rank to the middle
    field therefore carries into the child index, selecting the right child, exactly when the input exceeds the
    threshold. Each entry of ``trees`` holds the packed nodes, the node values multiplied by ``copies``, and the depth.
    """

    thresholds: list[np.ndarray]
    feature_bits: int
    rank_bits: int
    trees: list[tuple[np.ndarray, np.ndarray, int]]


def _iter_levels(children: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the node indices of each level in breadth-first order, with siblings adjacent."""
    level = np.array([0])
    while level.size:
        yield level
        level = children.take(level[children[level, 0] != level], axis=0).ravel()


def extract_distinct_trees(nodes: pa.Table) -> list[Tree]:
    """Extract the trees of a node table in order, deduplicating identical ones, which are common among stumps."""
    node_ids = nodes["node"].to_numpy()
    order = np.argsort(
        nodes["tree"].to_numpy().astype(np.int64) << 32 | node_ids, kind="stable"
    )
    arrays = (
        nodes["feature"].to_numpy(),
        nodes["value"].to_numpy(),
        np.column_stack([nodes["left"], nodes["right"]]),
    )
    distinct_trees, counts = {}, Counter()
    for start, end in pairwise([*np.flatnonzero(node_ids[order] == 0), nodes.num_rows]):
        tree_arrays = [array.take(order[start:end], axis=0) for array in arrays]
        dedup_key = b"".join(array.tobytes() for array in tree_arrays)
        distinct_trees.setdefault(dedup_key, tree_arrays)
        counts[dedup_key] += 1
    return [
        Tree(*tree_arrays, counts[dedup_key])
        for dedup_key, tree_arrays in distinct_trees.items()
    ]


def pack_trees(trees: Sequence[Tree], num_features: int) -> PackedTrees:
    """Bit-pack the trees for traversal, renumbering their nodes in breadth-first order."""
    splits = [
        np.flatnonzero(tree.children[:, 0] != tree.children[:, 1]) for tree in trees
    ]
    thresholds = np.unique(
        np.concatenate(
            [[], *(np.unique(tree.value[idx]) for tree, idx in zip(trees, splits))]
        )
    )
    coords = [
        (tree.feature[idx], np.searchsorted(thresholds, tree.value[idx]))
        for tree, idx in zip(trees, splits)
    ]
    is_used = np.zeros((num_features, len(thresholds)), bool)
    for tree_coords in coords:
        is_used[tree_coords] = True
    ranks = is_used.cumsum(axis=1)
    feature_bits = num_features.bit_length()
    rank_bits = int(ranks.max(initial=0)).bit_length()

    def pack(tree: Tree, split_idx: np.ndarray, split_coords: tuple) -> tuple:
        levels = list(_iter_levels(tree.children))
        order = np.concatenate(levels)
        node_ids = np.zeros(len(tree.value), np.int64)
        node_ids[order] = np.arange(len(order))
        codes = node_ids[tree.children[:, 0]] << rank_bits
        codes[split_idx] += 2**rank_bits - ranks[split_coords]
        return (
            (codes << feature_bits | tree.feature)[order],
            tree.copies * tree.value[order],
            len(levels) - 1,
        )

    return PackedTrees(
        [thresholds[mask] for mask in is_used],
        feature_bits,
        rank_bits,
        list(map(pack, trees, splits, coords)),
    )


def _evaluate_subtree(
    tree: Tree, node: int, inputs: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the leaf values predicted by a subtree. The result only has the dimensions of the inputs it depends on."""
    left, right = tree.children[node]
    if left == node:
        return tree.value[node]
    goes_right = inputs[tree.feature[node]] > tree.value[node]
    if goes_right.all() or not goes_right.any():
        return _evaluate_subtree(tree, right if goes_right.any() else left, inputs)
    left_val = _evaluate_subtree(tree, left, inputs)
    right_val = _evaluate_subtree(tree, right, inputs)
    return (
        left_val
        if left_val.ndim == right_val.ndim == 0 and left_val == right_val
        else np.where(goes_right, right_val, left_val)
    )


def _traverse_packed_trees(packed: PackedTrees, rows: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values, advancing all rows level by level. The last axis holds the bit-shifted ranks."""
    flat_ranks = rows.ravel()
    row_starts = np.arange(0, rows.size, rows.shape[-1])
    totals, (node, code, flat_idx) = np.zeros(len(row_starts)), np.zeros(
        (3, len(row_starts)), np.int64
    )
    feature_mask = np.array(2**packed.feature_bits - 1)
    child_shift = np.array(packed.feature_bits + packed.rank_bits)
    for codes, values, depth in packed.trees:
        node[:] = 0
        for _ in range(depth):
            # Indices are always in range; mode="wrap" just stops NumPy from buffering the output.
            codes.take(node, out=code, mode="wrap")
            np.bitwise_and(code, feature_mask, out=flat_idx)
            flat_idx += row_starts
            code += flat_ranks.take(flat_idx, mode="wrap")
            np.right_shift(code, child_shift, out=node)
        totals += values.take(node)
    return totals.reshape(rows.shape[:-1])


def sum_tree_probabilities(
    small_trees: Sequence[Tree], packed: PackedTrees, inputs: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum the trees' probabilities, given one array per feature. The arrays must broadcast to a common shape."""
    inputs = [np.asarray(values, np.float32) for values in inputs]
    totals = np.zeros(np.broadcast_shapes(*(values.shape for values in inputs)))
    if packed.trees and totals.size:
        dtype = np.min_scalar_type(2 ** (packed.feature_bits + packed.rank_bits) - 1)
        ranks = [
            (idx << packed.feature_bits).astype(dtype)
            for idx in map(np.searchsorted, packed.thresholds, inputs)
        ]
        step = WALK_ROWS // totals[0].size + 1
        for start in range(0, len(totals), step):
            batch = [
                np.broadcast_to(feature_ranks, totals.shape)[start : start + step]
                for feature_ranks in ranks
            ]
            totals[start : start + step] = _traverse_packed_trees(
                packed, np.stack(batch, axis=-1)
            )
    for tree in small_trees:
        if (leaf_values := _evaluate_subtree(tree, 0, inputs)).any():
            totals += tree.copies * leaf_values
    return totals
