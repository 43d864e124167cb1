"""Executor-side random forest training: bootstrap binned pairs, build per-node histograms and choose Gini splits.

The root has ``key`` 1, and the children of key k have keys 2k and 2k + 1. All random draws are hashes of the seed, the
tree and the pair or node, and all counts are integers, so splits do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from math import exp, factorial
from typing import NamedTuple

import numpy as np

from cartrank.operators.sampling import generate_uniforms

NUM_BINS = 32
# Pairs above ``bin`` go right. Leaves have zero ``gain``, and ``draws`` holds the bootstrap sample count per label.
NODE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("feature", "<i2"),
        ("bin", "u1"),
        ("gain", "<f8"),
        ("draws", "<f8", 2),
    ]
)

# Inverse-CDF lookup table that maps 16 random bits to a pair's Poisson(1) bootstrap count.
_POISSON_BOUNDS = 2**16 * np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(_POISSON_BOUNDS, np.arange(2**16) + 0.5).astype(
    np.uint8
)

# Trees per batch of root histograms. Bootstrap counts take 16 bits each, so one 64-bit addition covers four trees.
_TREES_PER_BATCH = 16
# Maximum pairs per run, small enough that their summed bootstrap counts cannot overflow 16 bits.
_RUN_PAIRS = 2048
# Adjacent features are bundled as long as each combination of their values averages at least this many pairs.
_PAIRS_PER_RUN = 16


class OpenNode(NamedTuple):
    """A node that may still be split. ``path`` holds a (feature, bin, goes right) tuple for each ancestor."""

    tree: int
    key: int
    path: tuple[tuple[int, int, bool], ...]
    most_rows: int


def bin_edges(values: np.ndarray) -> np.ndarray:
    """Return thresholds between distinct values that form at most ``NUM_BINS`` roughly equal-frequency bins."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) < NUM_BINS:
        return edges
    edge_idx = np.interp(
        np.arange(1, NUM_BINS) * len(values) / NUM_BINS,
        np.cumsum(counts[:-1]),
        np.arange(len(edges)),
    )
    return edges[np.unique(np.rint(edge_idx).astype(int))]


def pack_block(cells: np.ndarray, seeds: np.ndarray) -> dict[str, bytes]:
    """Deduplicate and serialize the pairs in ``cells``, which has one row per feature followed by a label row.

    Every pair keeps its seed. Seeds of duplicates come last, and ``owners`` maps each duplicate to its stored pair.
    """
    order = np.lexsort(cells[::-1])
    cells = cells.take(order, axis=1)
    seeds = seeds[order]
    is_first = np.append(True, (cells[:, 1:] != cells[:, :-1]).any(axis=0))
    return {
        "cells": cells.compress(is_first, axis=1).tobytes(),
        "seeds": np.append(seeds[is_first], seeds[~is_first]).tobytes(),
        "owners": (np.cumsum(is_first, dtype=np.int32) - 1)[~is_first].tobytes(),
    }


def add_bin_counts(
    histograms: np.ndarray, cells: np.ndarray, draws: np.ndarray
) -> None:
    """Add bootstrap counts to ``histograms`` by feature, label and bin. Counting features in twos halves the work."""
    offsets = cells[-1].astype(np.uint16) * NUM_BINS
    for i in range(0, len(histograms), 2):
        joint = np.bincount(
            (offsets + cells[i]) * NUM_BINS + cells[i + 1], draws, 2 * NUM_BINS**2
        ).reshape(2, NUM_BINS, -1)
        for hist, other_axis in zip(histograms[i : i + 2], (2, 1)):
            hist += joint.sum(axis=other_axis)


def _bundle_features(cells: np.ndarray) -> Iterator[tuple[range, np.ndarray]]:
    """Bundle adjacent features with low joint cardinality, such as customer features.

    Yields each bundle's feature range and a group ID per pair that identifies its feature values and label.
    """
    start, labels = 0, cells[-1].astype(np.intp)
    group_ids = labels
    for feature, bins in enumerate(cells[:-1]):
        joint_ids = group_ids * NUM_BINS + bins
        if feature > start and np.count_nonzero(
            np.bincount(joint_ids)
        ) * _PAIRS_PER_RUN > len(joint_ids):
            yield range(start, feature), group_ids
            start = feature
            joint_ids = labels * NUM_BINS + bins
        group_ids = (np.cumsum(np.bincount(joint_ids) > 0) - 1).take(joint_ids)
    yield range(start, len(cells) - 1), group_ids


def _sort_into_runs(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of ``group_ids`` and the start offset of each run of at most ``_RUN_PAIRS`` equal IDs."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    is_start = np.diff(group_ids.take(order), prepend=-1) > 0
    is_start[::_RUN_PAIRS] = True
    return order, np.flatnonzero(is_start)


@dataclass(frozen=True)
class SplitRules:
    """A forest's split rules: each node uses the best of ``tried`` randomly chosen features, with class weights."""

    features: int
    tried: int
    min_leaf: int
    max_depth: int
    weights: tuple[float, float]
    tree_seeds: np.ndarray

    def tried_features(self, trees: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
        """Return the random subset of features that each node may split on."""
        return np.argsort(
            generate_uniforms(self.tree_seeds[trees] ^ keys, self.features), axis=1
        )[:, : self.tried]

    def may_split(self, keys: np.ndarray, draws: np.ndarray) -> np.ndarray:
        return (
            (keys < 2**self.max_depth)
            & (draws.min(axis=-1) > 0)
            & (draws.sum(axis=-1) >= 2 * self.min_leaf)
        )

    def times_drawn(self, tree: int, seeds: np.ndarray) -> np.ndarray:
        """Return a tree's bootstrap count for each pair, given the pairs' seeds."""
        hashes = seeds * np.uint64(self.tree_seeds[tree] | 1)
        hashes >>= 48
        return _POISSON_LOOKUP.take(hashes.view(np.int64))

    def unpacked(
        self, cells: bytes, seeds: bytes, owners: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a packed block into the cells and seeds of all its pairs, including duplicates."""
        cells = np.frombuffer(cells, np.uint8).reshape(self.features + 1, -1)
        return np.hstack(
            [cells, cells.take(np.frombuffer(owners, np.int32), axis=1)]
        ), np.frombuffer(seeds, np.uint64)

    def drawn_pairs(
        self, nodes: Sequence[OpenNode], cells: bytes, seeds: bytes, owners: bytes
    ) -> Iterator[tuple]:
        """For each node, yield the block's cells, their bootstrap counts and a mask of the node's in-bag pairs."""
        cells = np.frombuffer(cells, np.uint8).reshape(self.features + 1, -1)
        seeds = np.frombuffer(seeds, np.uint64)
        owners = np.frombuffer(owners, np.int32)
        num_distinct = cells.shape[1]
        duplicated_idx, starts = np.unique(owners, return_index=True)
        for tree, tree_nodes in groupby(nodes, lambda node: node.tree):
            pair_draws = self.times_drawn(tree, seeds)
            draws = pair_draws[:num_distinct].astype(float)
            draws[duplicated_idx] += np.add.reduceat(
                pair_draws[num_distinct:], starts, dtype=np.int32
            )
            for node in tree_nodes:
                in_node = draws > 0
                for feature, split_bin, goes_right in node.path:
                    in_node &= (
                        cells[feature] > split_bin
                        if goes_right
                        else cells[feature] <= split_bin
                    )
                yield cells, draws, in_node

    def _draws_side_by_side(self, trees: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Return one row of per-tree bootstrap counts for each pair, packing four trees into each uint64."""
        multipliers = np.resize(
            self.tree_seeds[trees] | 1, len(trees) + -len(trees) % 4
        ).astype(np.uint64)
        draws = np.empty((len(seeds), len(multipliers)), np.uint16)
        lookup = _POISSON_LOOKUP.astype(np.uint16)
        for start in range(0, len(seeds), _RUN_PAIRS):
            hashes = seeds[start : start + _RUN_PAIRS, None] * multipliers
            hashes >>= 48
            lookup.take(
                hashes.view(np.int64),
                out=draws[start : start + _RUN_PAIRS],
                mode="wrap",
            )
        return draws.view(np.uint64)

    def root_counts(
        self, trees: np.ndarray, cells: bytes, seeds: bytes, owners: bytes
    ) -> np.ndarray:
        """Compute a packed block's root histograms, indexed by tree, candidate feature, label and bin.

        Every pair reaches every root, so the pairs are grouped once and each tree only aggregates the group totals.
        """
        (cells, seeds), bundles = self.unpacked(cells, seeds, owners), []
        for features, group_ids in _bundle_features(cells):
            order, starts = _sort_into_runs(group_ids)
            runs = cells.take(order[starts], axis=1).astype(np.intp)
            bundles.append(
                (
                    order,
                    starts,
                    {
                        feature: runs[-1] * NUM_BINS + runs[feature]
                        for feature in features
                    },
                )
            )
        subsets = self.tried_features(trees, 1).tolist()
        histograms = np.zeros((len(trees), self.tried, 2 * NUM_BINS))
        for batch_start in range(0, len(trees), _TREES_PER_BATCH):
            batch = slice(batch_start, batch_start + _TREES_PER_BATCH)
            draws = self._draws_side_by_side(trees[batch], seeds)
            for order, starts, bins in bundles:
                sums = (
                    np.add.reduceat(draws.take(order, axis=0), starts)
                    .view(np.uint16)
                    .T.astype(float, order="C")
                )
                for tree_hist, features, run_sums in zip(
                    histograms[batch], subsets[batch], sums
                ):
                    for i, feature in enumerate(features):
                        if feature in bins:
                            tree_hist[i] = np.bincount(
                                bins[feature], run_sums, 2 * NUM_BINS
                            )
        return histograms.reshape(len(trees), self.tried, 2, NUM_BINS)

    def split(
        self,
        keys: np.ndarray,
        draws: np.ndarray,
        subsets: np.ndarray,
        histograms: Iterable[np.ndarray],
    ) -> tuple:
        """Find each node's best split, and return the nodes and their two children as leaves.

        ``subsets`` holds each node's candidate features. For each of its columns, ``histograms`` yields the nodes'
        ``draws`` indexed by label, node and bin.
        """
        nodes = np.zeros(len(keys), NODE_DTYPE)
        children = np.zeros((len(keys), 2), NODE_DTYPE)
        (weight_0, weight_1), best_scores = self.weights, np.zeros(len(keys))
        totals = np.ascontiguousarray(draws.T)
        offsets = totals.cumsum(axis=1) - totals
        for features, hist in zip(subsets.T, histograms):
            # Most bins of a deep node are empty, so only evaluate non-empty bins as split points.
            nonempty = np.flatnonzero((hist[0] > 0) | (hist[1] > 0))
            node_idx = nonempty // NUM_BINS
            left = hist.reshape(2, -1).take(nonempty, axis=1).cumsum(
                axis=1
            ) - offsets.take(node_idx, axis=1)
            right = totals.take(node_idx, axis=1) - left
            valid = np.flatnonzero(
                (left[0] + left[1] >= self.min_leaf)
                & (right[0] + right[1] >= self.min_leaf)
            )
            left, right, node_idx = (
                values.take(valid, axis=-1) for values in (left, right, node_idx)
            )
            scores = (left[1] * right[0] - left[0] * right[1]) ** 2
            scores /= (weight_0 * left[0] + weight_1 * left[1]) * (
                weight_0 * right[0] + weight_1 * right[1]
            )
            improved = np.flatnonzero(scores > best_scores.take(node_idx))
            np.maximum.at(best_scores, node_idx[improved], scores[improved])
            improved = improved[scores[improved] == best_scores[node_idx[improved]]]
            improved = improved[np.diff(node_idx[improved], prepend=-1) > 0]
            updated = node_idx[improved]
            nodes["feature"][updated], nodes["bin"][updated] = (
                features[updated],
                nonempty[valid[improved]] % NUM_BINS,
            )
            children["draws"][updated, 0] = left[:, improved].T
        total_weight = np.maximum(
            weight_0 * totals[0] + weight_1 * totals[1], min(self.weights)
        )
        nodes["key"], nodes["draws"], nodes["gain"] = (
            keys,
            draws,
            2 * best_scores * (weight_0 * weight_1 / total_weight) ** 2,
        )
        children["key"], children["draws"][:, 1] = (
            2 * keys[:, None] + [0, 1],
            draws - children["draws"][:, 0],
        )
        return nodes, children

    def branch(
        self, node: OpenNode, cells: np.ndarray, draws: np.ndarray
    ) -> np.ndarray:
        """Grow the subtree rooted at ``node`` level by level, using the in-bag pairs that reach it."""
        node_idx, labels = np.zeros(len(draws), np.intp), cells[-1].astype(np.intp)
        keys = np.array([node.key])
        totals = np.bincount(labels, draws, 2)[None]
        subtree = []
        row_starts, cells = np.arange(0, cells.size, len(cells)), cells.T.ravel()

        def get_bins(features: np.ndarray) -> np.ndarray:
            flat_idx = features.astype(np.intp).take(node_idx, mode="wrap")
            flat_idx += row_starts
            return cells.take(flat_idx, mode="wrap")

        while len(keys):
            subsets, size = (
                self.tried_features(node.tree, keys),
                2 * len(keys) * NUM_BINS,
            )
            offsets = (labels * len(keys) + node_idx) * NUM_BINS
            histograms = (
                np.bincount(offsets + get_bins(col), draws, size).reshape(
                    2, -1, NUM_BINS
                )
                for col in subsets.T
            )
            nodes, children = self.split(keys, totals, subsets, histograms)
            child_exists = np.repeat(nodes["gain"] > 0, 2).reshape(-1, 2)
            is_open = child_exists & self.may_split(children["key"], children["draws"])
            subtree += [nodes, children[child_exists & ~is_open]]

            goes_right = get_bins(nodes["feature"]) > nodes["bin"].take(node_idx)
            node_idx = np.where(is_open.ravel(), is_open.cumsum() - 1, -1).take(
                2 * node_idx + goes_right
            )
            keys, totals, is_active = (
                children["key"][is_open],
                children["draws"][is_open],
                node_idx >= 0,
            )
            row_starts, node_idx, labels, draws = (
                array[is_active] for array in (row_starts, node_idx, labels, draws)
            )
        return np.concatenate(subtree)

    def pruned(self, nodes: np.ndarray) -> np.ndarray:
        """Return a whole tree's nodes sorted by key, merging sibling leaves with the same weighted majority label."""
        nodes = nodes.take(np.argsort(nodes["key"]))
        splits = np.flatnonzero(nodes["gain"])
        keep_mask = np.ones(len(nodes), bool)
        labels = (nodes["draws"] * self.weights).argmax(axis=1)
        left_idx = 2 * np.arange(len(splits)) + 1
        same_label = labels[left_idx] == labels[left_idx + 1]
        is_leaf = nodes["gain"] == 0
        splits = splits[same_label]
        left_idx = left_idx[same_label]
        while (merged := is_leaf[left_idx] & is_leaf[left_idx + 1]).any():
            (
                is_leaf[splits[merged]],
                keep_mask[left_idx[merged]],
                keep_mask[left_idx[merged] + 1],
            ) = (True, False, False)
            splits = splits[~merged]
            left_idx = left_idx[~merged]
        nodes["gain"][is_leaf] = nodes["feature"][is_leaf] = 0
        return nodes[keep_mask]
