"""A fitted random forest stored as a node table, and a ranker that uses it.

Spark ML represents a forest as linked objects that every task deserialises, which takes minutes and gigabytes
for deep trees. Flat arrays of the same nodes are compact, are broadcast once, and produce the same scores.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, least, lit

from cartrank.functions.blocks import (
    block_udf,
    lengths,
    to_ragged_lists,
    to_lists,
    to_matrix,
)
from cartrank.functions.concurrency import locked_cached_property, map_concurrently
from cartrank.models.lists import top_k_from_blocks
from cartrank.models.trees import (
    SMALL_TREE_NODES,
    PackedTrees,
    Tree,
    extract_distinct_trees,
    pack_trees,
    sum_tree_probabilities,
)
from cartrank.operators.candidate_features import CandidateFeatures, FeatureArrays
from cartrank.operators.labeled_pairs import LabeledPairs, to_feature_matrix
from cartrank.settings import ForestSpec
from cartrank.sources import files
from cartrank.sources.scratch import materialise

RELOAD_TOLERANCE = 1e-6
# About 200 MB. Larger forests are scored in multiple passes, each using a subset of the trees.
NODES_PER_PASS = 12_000_000
CONCURRENT_READS = 8
_METADATA_FILE = "_forest.json"
_PAIR_COLUMNS = ("customer_id", "cand_rank", "label")


def model_inputs(features: Sequence[str]) -> Column:
    """Assemble the feature columns into a single float array column.

    Single precision masks the rounding error of distributed sums, which could otherwise change a split.
    """
    return expr(f"array({', '.join(f'float({name})' for name in features)})")


def _split_by_feature(inputs: pa.ListArray, features: Sequence[str]) -> FeatureArrays:
    """Split a batch of ``model_inputs`` into one array per feature. Runs on executors."""
    return dict(
        zip(
            features,
            inputs.flatten().to_numpy().reshape(len(inputs), len(features)).T.copy(),
        )
    )


def _evaluate_pairs(
    pairs: LabeledPairs,
    evaluate_fn: Callable[[FeatureArrays], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Return each pair's keys, label and ``evaluate_fn`` result. Features are unpacked on the executors."""
    unpack = pairs.unpacker()

    def evaluate_block(packed: pa.StructArray) -> pa.ListArray:
        feature_arrays = {
            feature: values.take(index)
            for feature, (values, index) in unpack(packed).items()
        }
        return to_ragged_lists(
            evaluate_fn(feature_arrays), lengths(packed.field("wanted"))
        )

    return pairs.with_values(
        block_udf(evaluate_block, "array<double>")(pairs.packed()), output_col
    )


@dataclass(frozen=True)
class ScoringPass:
    """A subset of a forest's trees that is broadcast and scored together."""

    trees: Broadcast
    features: tuple[str, ...]

    @classmethod
    def of(cls, nodes: DataFrame, features: tuple[str, ...]) -> ScoringPass:
        """Create a scoring pass by broadcasting the trees in a node table."""
        trees = extract_distinct_trees(nodes.drop("decrease").toArrow())
        # Plain tuples can be unpickled on executors that do not have this package installed.
        small_trees = [
            tuple(tree) for tree in trees if len(tree.value) <= SMALL_TREE_NODES
        ]
        large_trees = tuple(
            pack_trees(
                [tree for tree in trees if len(tree.value) > SMALL_TREE_NODES],
                len(features),
            )
        )
        return cls(
            nodes.sparkSession.sparkContext.broadcast((small_trees, large_trees)),
            features,
        )

    def summed(self, feature_arrays: FeatureArrays) -> np.ndarray:
        """Sum the probabilities predicted by this pass's trees. Runs on executors."""
        (small_trees, large_trees), inputs = self.trees.value, [
            feature_arrays[name] for name in self.features
        ]
        return sum_tree_probabilities(
            list(map(Tree._make, small_trees)), PackedTrees(*large_trees), inputs
        )

    def summed_column(self) -> Column:
        """Return a column expression that applies ``summed`` to the feature columns."""

        def sum_probabilities(inputs):
            return pa.array(self.summed(_split_by_feature(inputs, self.features)))

        return arrow_udf(sum_probabilities, "double")(model_inputs(self.features))


@dataclass(eq=False)
class Forest:
    """A fitted random forest backed by a node table.

    ``nodes`` has the columns ``tree``, ``node``, ``feature``, ``value``, ``left``, ``right`` and impurity ``decrease``.
    ``value`` is a split's threshold or a leaf's probability of label 1. A leaf's child pointers refer to itself.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    classes: tuple[int, ...]
    spec: ForestSpec
    nodes_per_pass: int = NODES_PER_PASS

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        metadata = json.loads(files.read_text(spark, files.join(path, _METADATA_FILE)))
        spec = ForestSpec(**metadata["spec"])
        return cls(
            spark.read.parquet(path),
            tuple(metadata["features"]),
            tuple(metadata["classes"]),
            spec,
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return files.is_write_complete(spark, path) and files.exists(
            spark, files.join(path, _METADATA_FILE)
        )

    def save(self, path: str) -> None:
        """Write the node table, then the metadata file that marks the save as complete."""
        self.nodes.write.mode("overwrite").parquet(path)
        metadata = {
            "features": self.features,
            "classes": self.classes,
            "spec": asdict(self.spec),
        }
        files.write_text(
            self.nodes.sparkSession,
            files.join(path, _METADATA_FILE),
            json.dumps(metadata, indent=2),
        )

    @locked_cached_property
    def tree_sizes(self) -> dict[int, int]:
        """Node counts keyed by tree ID."""
        return dict(sorted(self.nodes.groupBy("tree").count().collect()))

    @locked_cached_property
    def passes(self) -> list[DataFrame]:
        """The node table split on tree boundaries, so that no broadcast is much larger than ``nodes_per_pass``."""
        trees_by_pass, node_offset = defaultdict(list), 0
        for tree_id, node_count in self.tree_sizes.items():
            trees_by_pass[node_offset // self.nodes_per_pass].append(tree_id)
            node_offset += node_count
        return [
            self.nodes.filter(col("tree").between(trees[0], trees[-1]))
            for trees in trees_by_pass.values()
        ]

    def earlier_passes(self) -> Iterator[ScoringPass]:
        """Yield every scoring pass except the last.

        Advancing the iterator destroys the current broadcast, so materialise each pass's result first.
        """
        for nodes in self.passes[:-1]:
            scoring_pass = ScoringPass.of(nodes, self.features)
            try:
                yield scoring_pass
            finally:
                scoring_pass.trees.destroy()

    @locked_cached_property
    def last_pass(self) -> ScoringPass:
        """The final scoring pass. Its broadcast is retained because the returned DataFrames depend on it."""
        return ScoringPass.of(self.passes[-1], self.features)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with each row's probability of label 1, averaged over the trees."""
        scored = df.withColumn(output_col, lit(0.0))
        for scoring_pass in self.earlier_passes():
            scored = materialise(
                scored.withColumn(
                    output_col, col(output_col) + scoring_pass.summed_column()
                )
            )
        return scored.withColumn(
            output_col,
            (col(output_col) + self.last_pass.summed_column()) / len(self.tree_sizes),
        )

    def _probability(self) -> Callable[[FeatureArrays], np.ndarray]:
        """Return an executor-side scoring function. Only valid for single-pass forests."""
        scoring_pass = self.last_pass
        tree_count = len(self.tree_sizes)
        return lambda feature_arrays: scoring_pass.summed(feature_arrays) / tree_count

    def pair_scores(
        self, pairs: DataFrame | LabeledPairs, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Score labelled pairs, returning ``extra_cols``, ``customer_id``, ``cand_rank``, ``label`` and ``score``."""
        if isinstance(pairs, LabeledPairs) and len(self.passes) == 1 and not extra_cols:
            return _evaluate_pairs(pairs, self._probability(), "score")
        return self.score(to_feature_matrix(pairs)).select(
            *extra_cols, *_PAIR_COLUMNS, "score"
        )

    def scored_pairs(
        self, pairs: DataFrame | LabeledPairs, extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``pair_scores`` and materialise the result for reuse."""
        scored = materialise(self.pair_scores(pairs, extra_cols))
        self.last_pass.trees.unpersist()
        return scored

    def differences(self, other: Forest, pairs: DataFrame | LabeledPairs) -> DataFrame:
        """Return the absolute ``difference`` between the two forests' scores for each pair."""
        if (
            isinstance(pairs, LabeledPairs)
            and len(self.passes) == len(other.passes) == 1
        ):
            predict = self._probability()
            predict_other = other._probability()
            compared = _evaluate_pairs(
                pairs,
                lambda values: abs(predict(values) - predict_other(values)),
                "difference",
            )
            return compared.select("difference")
        scored = other.score(self.score(to_feature_matrix(pairs)), "other_score")
        return scored.select(
            F.abs(col("score") - col("other_score")).alias("difference")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance: its normalised Gini impurity decrease, averaged over the trees."""
        per_tree = (
            self.nodes.filter("decrease > 0")
            .groupBy("tree", "feature")
            .agg(F.sum("decrease").alias("decrease"))
        )
        share = col("decrease") / F.sum("decrease").over(Window.partitionBy("tree"))
        per_feature = dict(
            per_tree.withColumn("share", share)
            .groupBy("feature")
            .agg(F.sum("share"))
            .collect()
        )
        total = sum(per_feature.values()) or 1.0
        return {
            name: per_feature.get(index, 0.0) / total
            for index, name in enumerate(self.features)
        }


def _score_in_one_scan(forests: Sequence[Forest], pairs: DataFrame) -> list[DataFrame]:
    if len(forests) == 1:
        return [forests[0].scored_pairs(pairs)]
    passes = list(
        map_concurrently(
            pairs.sparkSession,
            forests,
            lambda forest: forest.last_pass,
            CONCURRENT_READS,
        ).values()
    )
    features = forests[0].features
    tree_counts = [len(forest.tree_sizes) for forest in forests]
    score_cols = [f"score_{index}" for index in range(len(forests))]

    def score_batch(inputs):
        values = _split_by_feature(inputs, features)
        return pa.StructArray.from_arrays(
            [
                scoring_pass.summed(values) / count
                for scoring_pass, count in zip(passes, tree_counts)
            ],
            score_cols,
        )

    scores = arrow_udf(score_batch, ", ".join(f"{name} double" for name in score_cols))(
        model_inputs(features)
    )
    scored = materialise(
        pairs.withColumn("scores", scores).select(*_PAIR_COLUMNS, "scores.*")
    )
    for scoring_pass in passes:
        scoring_pass.trees.unpersist()
    return [
        scored.select(*_PAIR_COLUMNS, col(name).alias("score")) for name in score_cols
    ]


def score_forests(forests: Sequence[Forest], pairs: DataFrame) -> list[DataFrame]:
    """Return ``scored_pairs`` for each forest.

    Consecutive forests with the same features share a scan as long as they fit in one pass.
    """
    sizes = map_concurrently(
        pairs.sparkSession,
        forests,
        lambda forest: sum(forest.tree_sizes.values()),
        CONCURRENT_READS,
    )
    scans, scan_size = [], 0
    for forest in forests:
        if (
            not scans
            or scan_size + sizes[forest] > forest.nodes_per_pass
            or forest.features != scans[-1][0].features
        ):
            scans.append([])
            scan_size = 0
        scans[-1].append(forest)
        scan_size += sizes[forest]
    return [scored for scan in scans for scored in _score_in_one_scan(scan, pairs)]


@dataclass(frozen=True)
class ForestRanker:
    """Ranks all candidates for each customer with a forest, using features as of a single cutoff."""

    forest: Forest
    features: CandidateFeatures

    def recommend(self, customers: DataFrame, k: int) -> DataFrame:
        """Add top-k lists to any rows with a ``customer_id``. Customers without history use default features."""
        return self.profiled_lists(customers, k).drop("profile")

    def profiled_lists(self, customers: DataFrame, k: int | Column) -> DataFrame:
        """Add top-k lists and the ``profile`` used for scoring. Pass ``k`` as a column for per-customer lengths."""
        customers = self.features.with_grid_input(customers, "profile")
        input_cols = ["profile"]
        for scoring_pass in self.forest.earlier_passes():
            customers = materialise(
                customers.withColumn(
                    "so_far", self._sums_column(scoring_pass, input_cols)
                )
            )
            input_cols = ["profile", "so_far"]
        accumulate = self._adding(self.forest.last_pass)
        tree_count = len(self.forest.tree_sizes)
        length = least(lit(k), lit(len(self.features.candidates)))
        recommendations = top_k_from_blocks(
            customers,
            input_cols,
            lambda *arrays: accumulate(*arrays) / tree_count,
            length,
            lit(True),
        )
        return recommendations.drop("so_far")

    def _adding(self, scoring_pass: ScoringPass) -> Callable[..., np.ndarray]:
        """Return an executor-side function that adds this pass's scores to a customer block's partial sums."""
        score_block = self.features.grid_scorer(scoring_pass.summed)

        def accumulate(
            profiles: pa.StructArray, partial_sums: pa.ListArray | None = None
        ) -> np.ndarray:
            return score_block(profiles) + (
                0.0 if partial_sums is None else to_matrix(partial_sums)
            )

        return accumulate

    def _sums_column(
        self, scoring_pass: ScoringPass, input_cols: Sequence[str]
    ) -> Column:
        accumulate = self._adding(scoring_pass)
        return block_udf(
            lambda *arrays: to_lists(accumulate(*arrays)), "array<double>"
        )(*input_cols)
