"""Data-parallel training of embedding scorers by iterative parameter mixing (McDonald, Hall and Mann, 2010).

Customers are hash-partitioned into shards of bounded size, and each customer's embedding stays in its shard's row.
Only the item embeddings and network weights are shared. In every epoch, each shard trains a local copy of
these on its pairs, and the copies are then averaged. Sharding depends only on the data, so a seed gives the
same model on any cluster. Each epoch is checkpointed, so losing an executor only recomputes one shard of one epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    collect_list,
    get,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cartrank.functions.blocks import (
    block_udf,
    ranks_to_cell_indices,
    lengths,
    to_ragged_lists,
    aggregate_matrix,
    to_lists,
    to_matrix,
)
from cartrank.functions.frames import estimate_num_partitions
from cartrank.functions.values import total
from cartrank.models.gram import candidate_vectors
from cartrank.models.lists import top_k_from_blocks
from cartrank.models.networks import Network, Weights, sigmoid
from cartrank.settings import EmbeddingSpec
from cartrank.sources.scratch import checkpoint, materialise

START_SCALE = 0.1
# Adam's beta1 and beta2 (decay rates of the first and second moments), and the epsilon added to its denominator.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
ADAM_FLOOR = 1e-8


def _unflatten_weights(flat: np.ndarray, template: Weights) -> Weights:
    """Split a flat vector into views with the same names and shapes as ``template``."""
    parts = np.split(flat, np.cumsum([value.size for value in template.values()])[:-1])
    return {
        name: part.reshape(template[name].shape) for name, part in zip(template, parts)
    }


def _adam_step(state: np.ndarray, learning_rate: float) -> None:
    """Update the weights and moments in place. The gradient and scratch rows of ``state`` are overwritten."""
    weights, first_moment, second_moment, gradient, scratch = state
    first_moment += np.multiply(
        np.subtract(gradient, first_moment, out=scratch), 1 - MEAN_DECAY, out=scratch
    )
    gradient *= gradient
    second_moment += np.multiply(
        np.subtract(gradient, second_moment, out=scratch), 1 - SQUARE_DECAY, out=scratch
    )
    denominator = np.add(np.sqrt(second_moment, out=scratch), ADAM_FLOOR, out=scratch)
    weights -= np.divide(
        np.multiply(first_moment, learning_rate, out=gradient),
        denominator,
        out=gradient,
    )


def _train_epoch(
    network: Network,
    start: Weights,
    pairs: dict[str, np.ndarray],
    labels: np.ndarray,
    spec: EmbeddingSpec,
    rng: np.random.Generator,
) -> Weights:
    """Run one epoch of mini-batch Adam. ``pairs`` holds row indices into the 'customer' and 'item' embeddings."""
    state = np.zeros((5, sum(value.size for value in start.values())), np.float32)
    state[0] = np.concatenate([value.ravel() for value in start.values()])
    weights = _unflatten_weights(state[0], start)
    gradients = _unflatten_weights(state[3], start)
    # np.add.at is much faster with flat indices than with row indices.
    flat_indices = _unflatten_weights(np.arange(state.shape[1]), start)
    batches = np.array_split(rng.permutation(len(labels)), min(spec.steps, len(labels)))
    for step, batch in enumerate(batches, start=1):
        batch_pairs = {side: indices.take(batch) for side, indices in pairs.items()}
        embeddings = {
            side: weights[side].take(indices, axis=0)
            for side, indices in batch_pairs.items()
        }
        state[3] = 0
        for name, gradient in network.gradients(
            weights, embeddings, labels[batch], rng
        ).items():
            if name in pairs:
                np.add.at(
                    state[3],
                    flat_indices[name].take(batch_pairs[name], axis=0).ravel(),
                    np.float32(gradient).ravel(),
                )
            else:
                gradients[name][:] = gradient
        _adam_step(
            state,
            spec.learning_rate
            * (1 - SQUARE_DECAY**step) ** 0.5
            / (1 - MEAN_DECAY**step),
        )
    return weights


def _train_shards(
    shards: DataFrame,
    network: Network,
    shared_weights: Weights,
    spec: EmbeddingSpec,
    seed: list,
) -> DataFrame:
    """Train each shard for one epoch, returning its new customer ``embeddings`` and shared-weight ``update``."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            rng = np.random.default_rng([*seed, shard["shard"][0].as_py()])
            members = shard["members"][0].values
            embeddings = shard["embeddings"][0].values
            if embeddings is None:
                embeddings = to_lists(
                    rng.normal(0, START_SCALE, (len(members), network.row_width))
                )
            positives = members.field("positives")
            negatives = members.field("negatives")
            customer_idx, item_idx = np.hstack(
                [ranks_to_cell_indices(positives), ranks_to_cell_indices(negatives)]
            )
            labels = (np.arange(len(item_idx)) < lengths(positives).sum()).astype(
                np.float32
            )

            initial_weights = {**shared_weights, "customer": to_matrix(embeddings)}
            weights = _train_epoch(
                network,
                initial_weights,
                {"customer": customer_idx, "item": item_idx},
                labels,
                spec,
                rng,
            )
            update = np.concatenate(
                [weights[name].ravel() for name in shared_weights], dtype=float
            ) * len(labels)
            new_embeddings = pa.ListArray.from_arrays(
                [0, len(members)], to_lists(weights["customer"])
            )
            columns = [
                shard["shard"],
                shard["members"],
                new_embeddings,
                to_lists(update[None]),
            ]
            yield pa.record_batch(columns, ["shard", "members", "embeddings", "update"])

    return shards.drop("update").mapInArrow(train_partition, shards.schema)


def _average_shard_weights(shards: DataFrame, template: Weights, pairs: int) -> Weights:
    """Average the shared weights across shards, weighted by each shard's pair count."""

    def add_updates(sums: np.ndarray, updates: pa.ListArray) -> None:
        sums += to_matrix(updates).sum(axis=0)

    weighted_sum = aggregate_matrix(
        shards.select("update"),
        add_updates,
        (1, sum(value.size for value in template.values())),
    )
    return _unflatten_weights(weighted_sum[0] / pairs, template)


def _untrained_shards(labeled: DataFrame, count: int) -> DataFrame:
    shard = pmod(xxhash64("customer_id"), lit(count)).cast("int").alias("shard")
    members = sort_array(
        collect_list(struct("customer_id", "positives", "negatives"))
    ).alias("members")
    grouped = (
        labeled.filter("size(positives) + size(negatives) > 0")
        .groupBy(shard)
        .agg(members)
    )
    null_columns = {
        "embeddings": lit(None).cast("array<array<float>>"),
        "update": lit(None).cast("array<double>"),
    }
    return grouped.repartitionById(
        min(count, estimate_num_partitions(labeled)), "shard"
    ).withColumns(null_columns)


@dataclass(frozen=True)
class EmbeddingScorer:
    """A trained network, stored as customer and item vectors whose dot products are logits."""

    customer_vectors: DataFrame
    item_vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        labeled: DataFrame,
        n_items: int,
        network: Network,
        spec: EmbeddingSpec,
        seed: int,
    ) -> EmbeddingScorer:
        """Train on customers' ``positives`` and ``negatives``, which are ranks among ``n_items`` candidates."""
        n_pairs = labeled.agg(total(size("positives") + size("negatives"))).first()[0]
        rng = np.random.default_rng(seed)
        shared_weights = {
            **network.initial_weights(rng),
            "item": rng.normal(0, START_SCALE, (n_items, network.row_width)),
        }
        shards = _untrained_shards(
            labeled, max(n_pairs // spec.shard_pairs + 1, spec.min_shards)
        )
        for epoch in range(spec.passes):
            shards = checkpoint(
                _train_shards(shards, network, shared_weights, spec, [seed, epoch])
            )
            shared_weights = _average_shard_weights(
                shards, shared_weights, max(n_pairs, 1)
            )

        def compute_vectors(embeddings: pa.ListArray) -> pa.ListArray:
            return to_lists(
                network.vectors(
                    shared_weights, "customer", to_matrix(embeddings).astype(float)
                )
            )

        members = shards.select(inline(arrays_zip("members.customer_id", "embeddings")))
        customers = members.select(
            "customer_id",
            block_udf(compute_vectors, "array<double>")("embeddings").alias("vector"),
        )
        return cls(
            materialise(customers),
            network.vectors(shared_weights, "item", shared_weights["item"]),
        )

    def recommend(self, footprints: DataFrame, k: int) -> DataFrame:
        item_vectors = self.item_vectors
        customers = footprints.join(self.customer_vectors, "customer_id", "left")
        recommendations = top_k_from_blocks(
            customers,
            ["vector"],
            lambda vectors: sigmoid(to_matrix(vectors) @ item_vectors.T),
            min(k, len(item_vectors)),
        )
        return recommendations.drop("vector")

    def score_ranks(self, customers: DataFrame) -> DataFrame:
        """Add ``scores`` for each customer's ``ranks``. Unknown customers fall back to the mean customer vector."""
        item_vectors = self.item_vectors
        mean_exprs = (avg(get("vector", dim)) for dim in range(item_vectors.shape[1]))
        mean_vector = lit(
            [value or 0.0 for value in self.customer_vectors.agg(*mean_exprs).first()]
        )

        def score(vectors: pa.ListArray, ranks: pa.ListArray) -> pa.ListArray:
            return to_ragged_lists(
                sigmoid(
                    (to_matrix(vectors) @ item_vectors.T)[ranks_to_cell_indices(ranks)]
                ),
                lengths(ranks),
            )

        scores = block_udf(score, "array<double>")(
            coalesce("vector", mean_vector), "ranks"
        )
        return (
            customers.join(self.customer_vectors, "customer_id", "left")
            .withColumn("scores", scores)
            .drop("vector")
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        return self.customer_vectors.unionByName(
            candidate_vectors(spark, self.item_vectors), allowMissingColumns=True
        )
