"""Distributed random forest training on labelled pairs (Panda, Herbach, Basu and Bayardo, 2009).

Roots and other large nodes are split using histograms, aggregated across tasks in one scan per level for all trees.
At deeper levels the histograms would be larger than the data, which is what makes deep forests slow in Spark ML.
Once a node is small enough, its pairs are therefore shuffled to a single group, which grows the subtree locally.

With few features there are few bin combinations, so a single scan aggregates each tree's bootstrap counts per
combination, and the tree is grown from that joint histogram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil, log2, prod, sqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, transform, xxhash64

from cartrank.functions.blocks import iter_blocks, aggregate_matrix, to_matrix
from cartrank.functions.frames import create_small_df
from cartrank.models.forest import Forest, model_inputs
from cartrank.models.groves import read_tree_batches, save_tree_batch
from cartrank.models.tree_splits import (
    NUM_BINS,
    NODE_DTYPE,
    OpenNode,
    SplitRules,
    add_bin_counts,
    bin_edges,
    pack_block,
)
from cartrank.operators.labeled_pairs import (
    IndexedFeatures,
    LabeledPairs,
    unpack_labels,
    to_feature_matrix,
)
from cartrank.operators.ordering import OrderStatistics
from cartrank.settings import ForestSpec
from cartrank.sources.scratch import materialise

# Maximum tree depth, even when no limit is configured. Matches Spark ML.
DEEPEST_TREE = 30
# Approximate sample size for computing quantile bin edges. All pairs are then binned and counted.
EDGE_PAIRS = 20_000
BLOCK_PAIRS = 100_000
# Maximum rows shuffled to one group. Each row takes about one byte per feature.
BRANCH_ROWS = 500_000
# Limits histogram memory in each task and on the driver: 0.5 KB per node and sampled feature.
NODES_PER_SCAN = 4096
# Limits joint histogram memory in each task: 8 bytes per tree and bin combination.
TALLY_CELLS = 8_000_000
ROWS_PER_TASK = 4_000_000
MAX_CONCURRENT_FITS = 8

_NODE_TABLE = "tree int, node int, feature smallint, value double, left int, right int, decrease double"
_NODE_WEIGHTS = {"draws": "bigint", "weight_0": "double", "weight_1": "double"}

# Executor-side reader that yields a record batch's pairs in chunks of (seeds, labels, features).
PairReader = Callable[
    [pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, IndexedFeatures]]
]


def max_concurrent_fits(spark: SparkSession, pairs: int) -> int:
    """Return how many fits to run concurrently for a pair count. Each running fit caches about 40 bytes per pair."""
    return min(
        MAX_CONCURRENT_FITS,
        ceil(spark.sparkContext.defaultParallelism * ROWS_PER_TASK / max(pairs, 1)),
    )


def _count_labels(pairs: DataFrame | LabeledPairs) -> dict[int, int]:
    return (
        pairs.label_counts()
        if isinstance(pairs, LabeledPairs)
        else dict(pairs.groupBy("label").count().collect())
    )


def _sample_by_customer(df: DataFrame, max_pairs: int, seed: int) -> DataFrame:
    """Sample at most ``max_pairs`` pairs, taking customers in seeded hash order and keeping all of their pairs."""
    customer_hash = shiftrightunsigned(xxhash64("customer_id", lit(seed)), 16)
    return df.filter(
        customer_hash < OrderStatistics(df, customer_hash).at([max_pairs])[max_pairs]
    )


def _resolve_max_features(max_features: str, features: int) -> int:
    strategies = {
        "sqrt": sqrt,
        "auto": sqrt,
        "log2": log2,
        "onethird": lambda count: count / 3,
        "all": int,
    }
    if max_features in strategies:
        return max(1, ceil(strategies[max_features](features)))
    if not (
        0 < float(max_features) <= 1 or max_features.isdigit() and int(max_features)
    ):
        raise ValueError(
            f"max_features must be a count, a fraction or one of {list(strategies)}, got {max_features!r}"
        )
    return (
        min(int(max_features), features)
        if max_features.isdigit()
        else ceil(float(max_features) * features)
    )


def _with_pair_seeds(
    pairs: DataFrame | LabeledPairs, features: Sequence[str], seed: int
) -> tuple[DataFrame, PairReader]:
    """Return a DataFrame with a deterministic seed for each pair, and a reader for its record batches."""
    if not isinstance(pairs, LabeledPairs):

        def read_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
            index = np.arange(len(batch))
            values = {
                name: (column, index)
                for name, column in zip(features, to_matrix(batch["inputs"]).T)
            }
            yield batch["seed"].to_numpy(), batch["label"].to_numpy(), values

        pair_seed = xxhash64("customer_id", "cand_rank", lit(seed)).alias("seed")
        return (
            pairs.select(pair_seed, "label", model_inputs(features).alias("inputs")),
            read_pairs,
        )
    unpack = pairs.unpacker()

    def read_packed_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
        for seeds, packed in iter_blocks([batch]):
            values = unpack(packed)
            yield seeds.flatten().to_numpy(), unpack_labels(packed), {
                name: values[name] for name in features
            }

    pair_seeds = transform(
        "wanted", lambda rank: xxhash64("customer_id", rank, lit(seed))
    )
    return (
        pairs.customers.select(
            pair_seeds.alias("seeds"), pairs.packed().alias("packed")
        ),
        read_packed_pairs,
    )


def _binned_blocks(
    rows: DataFrame, read: PairReader, edges: Sequence[np.ndarray]
) -> DataFrame:
    """Bin the feature values and pack each partition into blocks of up to ``BLOCK_PAIRS`` pairs."""

    def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((len(edges) + 1, 0), np.uint8)
        seeds = np.zeros(0, np.int64)
        for chunk_seeds, labels, features in (
            chunk for batch in filter(len, batches) for chunk in read(batch)
        ):
            indexed = zip(edges, features.values())
            bins = [
                np.searchsorted(feature_edges, values).astype(np.uint8).take(index)
                for feature_edges, (values, index) in indexed
            ]
            cells = np.hstack([cells, np.array([*bins, labels], np.uint8)])
            seeds = np.append(seeds, chunk_seeds)
            while len(seeds) >= BLOCK_PAIRS:
                yield pa.RecordBatch.from_pylist(
                    [pack_block(cells[:, :BLOCK_PAIRS], seeds[:BLOCK_PAIRS])]
                )
                cells = cells[:, BLOCK_PAIRS:]
                seeds = seeds[BLOCK_PAIRS:]
        if len(seeds):
            yield pa.RecordBatch.from_pylist([pack_block(cells, seeds)])

    return rows.mapInArrow(bin_and_pack, "cells binary, seeds binary, owners binary")


def _split_in_place(
    blocks: DataFrame, rules: SplitRules, nodes: Sequence[OpenNode]
) -> Iterator[tuple]:
    """Split nodes in one scan of the blocks. Return each node's split, two children and row count upper bound."""
    tree_ids, keys = np.array([node[:2] for node in nodes]).T
    sampled_features = rules.tried_features(tree_ids, keys)
    columns = np.column_stack([sampled_features, np.full(len(nodes), -1)])

    def update_node_histograms(sums: np.ndarray, *fields: pa.Array) -> None:
        for block in zip(*fields):
            node_samples = rules.drawn_pairs(nodes, *(field.as_py() for field in block))
            for node, node_sums, node_columns, (cells, sample_counts, mask) in zip(
                nodes, sums, columns, node_samples
            ):
                cells = cells[node_columns]
                if node.path:
                    row_indices = np.flatnonzero(mask)
                    cells = cells.take(row_indices, axis=1)
                    sample_counts = sample_counts.take(row_indices)
                add_bin_counts(
                    node_sums[1:].reshape(-1, 2, NUM_BINS), cells, sample_counts
                )
                node_sums[0] += np.count_nonzero(mask)

    def update_root_histograms(sums: np.ndarray, *fields: pa.Array) -> None:
        for block in zip(*fields):
            cells, seeds, owners = (field.as_py() for field in block)
            sums[:, 1:] += rules.root_counts(tree_ids, cells, seeds, owners).reshape(
                len(nodes), -1
            )
            sums[:, 0] += len(cells) // (rules.features + 1)

    update_fn = (
        update_node_histograms
        if any(node.path for node in nodes)
        else update_root_histograms
    )
    sums = aggregate_matrix(
        blocks, update_fn, (len(nodes), 1 + rules.tried * 2 * NUM_BINS)
    )
    histograms = sums[:, 1:].reshape(len(nodes), -1, 2, NUM_BINS).transpose(1, 2, 0, 3)
    return zip(
        *rules.split(keys, histograms[0].sum(axis=2).T, sampled_features, histograms),
        sums[:, 0],
    )


def _grow_top_levels(
    blocks: DataFrame, rules: SplitRules, pairs: int
) -> tuple[DataFrame, list[OpenNode]]:
    """Return each ``tree``'s packed upper ``nodes``, and the open nodes that are small enough to grow locally."""
    large_nodes, small_nodes = [
        OpenNode(tree_id, 1, (), pairs) for tree_id in range(len(rules.tree_seeds))
    ], []
    nodes_by_tree = [[] for _ in large_nodes]
    while large_nodes:
        node_batch, large_nodes = (
            sorted(large_nodes[:NODES_PER_SCAN]),
            large_nodes[NODES_PER_SCAN:],
        )
        for node, (split, children, max_rows) in zip(
            node_batch, _split_in_place(blocks, rules, node_batch)
        ):
            nodes_by_tree[node.tree].append(split.tobytes())
            for is_right, child in zip(
                (False, True), children if split["gain"] else ()
            ):
                if not rules.may_split(child["key"], child["draws"]):
                    nodes_by_tree[node.tree].append(child.tobytes())
                    continue
                path = (
                    *node.path,
                    (int(split["feature"]), int(split["bin"]), is_right),
                )
                child_node = OpenNode(
                    node.tree,
                    int(child["key"]),
                    path,
                    int(min(max_rows, child["draws"].sum())),
                )
                (
                    large_nodes if child_node.most_rows > BRANCH_ROWS else small_nodes
                ).append(child_node)
    return create_small_df(
        blocks.sparkSession,
        enumerate(map(b"".join, nodes_by_tree)),
        "tree int, nodes binary",
    ), sorted(small_nodes)


def _estimate_num_tasks(spark: SparkSession, nodes: Sequence[OpenNode]) -> int:
    tasks_by_size = sum(node.most_rows for node in nodes) // ROWS_PER_TASK
    return max(1, min(len(nodes), spark.sparkContext.defaultParallelism), tasks_by_size)


def _branches(
    blocks: DataFrame, rules: SplitRules, nodes: Sequence[OpenNode]
) -> DataFrame:
    """Shuffle the sampled pairs by the open node they reach, and grow each subtree into packed ``nodes``."""
    num_cols = rules.features + 1

    def partition_by_node(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for block in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        ):
            # In row-major order, customer and item features form repeated byte sequences that compress well.
            row_major = (
                np.frombuffer(block["cells"], np.uint8).reshape(num_cols, -1).T.copy()
            )
            chunks = []
            buffered_rows = 0
            for node_index, (_, sample_counts, mask) in enumerate(
                rules.drawn_pairs(nodes, **block)
            ):
                if len(row_indices := np.flatnonzero(mask)):
                    cells = row_major.take(row_indices, axis=0)
                    sample_counts = sample_counts.take(row_indices)
                    payload = (
                        cells.tobytes()
                        + sample_counts.astype(
                            np.min_scalar_type(int(sample_counts.max()))
                        ).tobytes()
                    )
                    compressed = codec.compress(payload, asbytes=True)
                    chunks.append(
                        {
                            "place": node_index,
                            "rows": len(row_indices),
                            "size": len(payload),
                            "packed": compressed,
                        }
                    )
                    buffered_rows += len(row_indices)
                if chunks and (
                    buffered_rows > BRANCH_ROWS or node_index == len(nodes) - 1
                ):
                    yield pa.RecordBatch.from_pylist(chunks)
                    chunks, buffered_rows = [], 0

    def grow_subtree(chunks: pa.Table) -> pa.Table:
        node = nodes[chunks["place"][0].as_py()]
        codec = pa.Codec("zstd")
        cells = []
        sample_counts = []
        for chunk in chunks.to_pylist():
            payload = codec.decompress(chunk["packed"], chunk["size"])
            num_rows = chunk["rows"]
            cells.append(
                np.frombuffer(payload, np.uint8, num_rows * num_cols).reshape(
                    num_rows, num_cols
                )
            )
            sample_counts.append(
                np.frombuffer(
                    payload,
                    f"u{chunk['size'] // num_rows - num_cols}",
                    offset=num_rows * num_cols,
                )
            )
        subtree = rules.branch(
            node, np.concatenate(cells).T, np.concatenate(sample_counts, dtype=float)
        )
        return pa.table(
            {"tree": pa.array([node.tree], pa.int32()), "nodes": [subtree.tobytes()]}
        )

    chunks_df = blocks.mapInArrow(
        partition_by_node, "place bigint, rows bigint, size bigint, packed binary"
    )
    by_node = chunks_df.repartition(
        _estimate_num_tasks(blocks.sparkSession, nodes), "place"
    ).groupBy("place")
    return by_node.applyInArrow(grow_subtree, "tree int, nodes binary")


def _grow_trees_from_histograms(
    blocks: DataFrame, rules: SplitRules, shape: tuple[int, ...]
) -> DataFrame:
    """Return each ``tree``'s packed ``nodes``, grown from its bootstrap counts per bin/label combination in ``shape``."""
    num_trees = len(rules.tree_seeds)
    histogram_size = prod(shape)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((num_trees, histogram_size))
        codec = pa.Codec("zstd")
        for block in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        ):
            cells, seeds = rules.unpacked(**block)
            flat_indices = np.ravel_multi_index(cells, shape)
            for tree_id, histogram in enumerate(histograms):
                histogram += np.bincount(
                    flat_indices, rules.times_drawn(tree_id, seeds), histogram_size
                )
        compressed = [
            codec.compress(histogram, asbytes=True) for histogram in histograms
        ]
        yield pa.record_batch(
            {"tree": np.arange(num_trees, dtype=np.int32), "packed": compressed}
        )

    def grow_tree(partials: pa.Table) -> pa.Table:
        tree_id = partials["tree"][0].as_py()
        codec = pa.Codec("zstd")
        histogram = sum(
            np.frombuffer(codec.decompress(compressed.as_py(), 8 * histogram_size))
            for compressed in partials["packed"]
        )
        # Always include the first combination, so that a tree with an empty bootstrap sample still gets a root.
        flat_indices = np.union1d(0, np.flatnonzero(histogram))
        cells = np.array(np.unravel_index(flat_indices, shape), np.uint8)
        tree_nodes = rules.branch(
            OpenNode(tree_id, 1, (), len(flat_indices)), cells, histogram[flat_indices]
        )
        return pa.table(
            {"tree": pa.array([tree_id], pa.int32()), "nodes": [tree_nodes.tobytes()]}
        )

    num_partitions = min(num_trees, blocks.sparkSession.sparkContext.defaultParallelism)
    by_tree = (
        blocks.mapInArrow(build_histograms, "tree int, packed binary")
        .repartition(num_partitions, "tree")
        .groupBy("tree")
    )
    return by_tree.applyInArrow(grow_tree, "tree int, nodes binary")


def _build_node_table(
    parts: DataFrame, rules: SplitRules, edges: Sequence[np.ndarray]
) -> DataFrame:
    """Merge each tree's packed parts into a ``Forest`` node table, including the ``_NODE_WEIGHTS`` columns."""
    thresholds = np.array(
        [
            np.pad(feature_edges, (0, NUM_BINS - len(feature_edges)))
            for feature_edges in edges
        ]
    )

    def assemble_tree(tree_parts: pa.Table) -> pa.Table:
        nodes = rules.pruned(
            np.frombuffer(b"".join(tree_parts["nodes"].to_pylist()), NODE_DTYPE)
        )
        node_ids = np.arange(len(nodes), dtype=np.int32)
        is_split = nodes["gain"] > 0
        right_ids, (weight_0, weight_1) = (
            2 * is_split.cumsum(dtype=np.int32),
            (nodes["draws"] * rules.weights).T,
        )
        probability = weight_1 / np.maximum(weight_0 + weight_1, min(rules.weights))
        columns = {
            "tree": np.full(len(nodes), tree_parts["tree"][0].as_py(), np.int32),
            "node": node_ids,
            "feature": nodes["feature"].copy(),
            "value": np.where(
                is_split, thresholds[nodes["feature"], nodes["bin"]], probability
            ),
            "left": np.where(is_split, right_ids - 1, node_ids),
            "right": np.where(is_split, right_ids, node_ids),
            "decrease": nodes["gain"] * (weight_0 + weight_1),
        }
        weights = nodes["draws"].sum(axis=1).astype(np.int64), weight_0, weight_1
        return pa.table(columns | dict(zip(_NODE_WEIGHTS, weights)))

    return parts.groupBy("tree").applyInArrow(
        assemble_tree, ", ".join([_NODE_TABLE, *map(" ".join, _NODE_WEIGHTS.items())])
    )


class TrainingSet:
    """Context manager that bins and caches labelled pairs for forest training.

    Uses all pairs unless ``max_pairs`` is set. A pair's bootstrap counts are derived from its customer, its rank and
    the seed, so the same seed produces the same forest on any cluster.
    """

    def __init__(
        self,
        dataset: DataFrame | LabeledPairs,
        features: Sequence[str],
        max_pairs: int | None,
        seed: int,
    ) -> None:
        self._spark = to_feature_matrix(dataset).sparkSession
        self._features = tuple(features)
        self._seed = seed
        self.label_counts = _count_labels(dataset)
        if max_pairs is not None and self.pairs > max_pairs:
            dataset = _sample_by_customer(to_feature_matrix(dataset), max_pairs, seed)
            self.label_counts = _count_labels(dataset)
        self._source = dataset

    def __enter__(self) -> Self:
        seeded_df, _ = _with_pair_seeds(
            to_feature_matrix(self._source), self._features, self._seed
        )
        sample = (
            seeded_df.filter(col("seed") % (self.pairs // EDGE_PAIRS + 1) == 0)
            .select("inputs")
            .toArrow()
        )
        values = (
            sample["inputs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self._features))
        )
        self._edges = list(map(bin_edges, values.T))
        self._blocks = _binned_blocks(
            *_with_pair_seeds(self._source, self._features, self._seed), self._edges
        ).persist()
        self._blocks.count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    @property
    def pairs(self) -> int:
        return sum(self.label_counts.values())

    def fit(self, spec: ForestSpec) -> Forest:
        return self._forest(materialise(self._nodes(spec).drop(*_NODE_WEIGHTS)), spec)

    def grow(self, spec: ForestSpec) -> list[str]:
        """Train the same forest as ``fit``, save it as Spark ML models of ``grove_trees`` trees, and return the paths."""
        nodes = materialise(self._nodes(spec))
        tree_ids = range(spec.trees)
        batch_size = spec.grove_trees
        return [
            save_tree_batch(
                nodes, tree_ids[start : start + batch_size], len(self._features)
            )
            for start in tree_ids[::batch_size]
        ]

    def forest_of(self, batch_paths: Sequence[str], spec: ForestSpec) -> Forest:
        """Load saved tree batches as a single forest."""
        return self._forest(read_tree_batches(self._spark, batch_paths), spec)

    def _forest(self, nodes: DataFrame, spec: ForestSpec) -> Forest:
        return Forest(nodes, self._features, tuple(sorted(self.label_counts)), spec)

    def _nodes(self, spec: ForestSpec) -> DataFrame:
        if not self.pairs:
            raise ValueError("there are no labelled pairs to train a forest on")
        rules = self._rules(spec)
        shape = (*(len(feature_edges) + 1 for feature_edges in self._edges), 2)
        if prod(shape) <= min(BRANCH_ROWS, TALLY_CELLS // spec.trees):
            return _build_node_table(
                _grow_trees_from_histograms(self._blocks, rules, shape),
                rules,
                self._edges,
            )
        parts, small_nodes = _grow_top_levels(self._blocks, rules, self.pairs)
        if small_nodes:
            parts = parts.unionByName(_branches(self._blocks, rules, small_nodes))
        num_partitions = min(_estimate_num_tasks(self._spark, small_nodes), spec.trees)
        return _build_node_table(
            parts.repartition(num_partitions, "tree"), rules, self._edges
        )

    def _rules(self, spec: ForestSpec) -> SplitRules:
        """Build the split rules for ``spec``. In a balanced forest, each class gets half of the total weight."""
        if min(spec.trees, spec.min_leaf) < 1:
            raise ValueError(f"trees and min_leaf must be positive, got {spec}")
        balanced_weights = tuple(
            self.pairs / (2 * self.label_counts.get(label, 1)) for label in (0, 1)
        )
        return SplitRules(
            features=len(self._features),
            tried=_resolve_max_features(str(spec.max_features), len(self._features)),
            min_leaf=spec.min_leaf,
            max_depth=min(spec.max_depth or DEEPEST_TREE, DEEPEST_TREE),
            weights=balanced_weights if spec.balanced else (1.0, 1.0),
            tree_seeds=np.random.default_rng(self._seed % 2**64).integers(
                2**63, size=spec.trees
            ),
        )


def fit_forest(
    dataset: DataFrame | LabeledPairs,
    features: Sequence[str],
    spec: ForestSpec,
    seed: int,
) -> Forest:
    """Fit a forest on rows with ``customer_id``, ``cand_rank``, a 0/1 ``label`` and the ``features`` columns."""
    with TrainingSet(dataset, features, spec.max_pairs, seed) as training_set:
        return training_set.fit(spec)
