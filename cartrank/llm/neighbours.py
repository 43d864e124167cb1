"""Approximate nearest neighbour search by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query probes its nearest buckets. The probe count is
calibrated as the smallest that reaches the target recall against a brute-force search on a sample of the queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartrank.functions.frames import union_all
from cartrank.llm.cross_polytope import CrossPolytopeLsh
from cartrank.llm.texts import lists
from cartrank.sources.scratch import materialise

CELL_ROWS = 256
SHARD_ROWS = 2048
MAX_CROWDED_CELLS = 1 << 20

_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_FOUND_DDL = "query_id long, vec_id long, score double"
_QUERY_BLOCK, _HASH_BLOCK = 64, 512
_ROUNDING = 1e-12


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The neighbour ``rows``, the number of buckets probed per table, and the recall measured on the query sample."""

    rows: DataFrame
    probes: int
    sampled_recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    tables: int = 8,
    sample_size: int = 256,
    seed: int = 42,
) -> NeighbourSearchResult:
    """Find the ``k`` nearest ``vectors`` for each row of ``queries``. Both need ``vec_id`` and ``embedding``.

    Result rows have ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine similarity. Each query
    gets ``k`` rows, or all vectors if there are fewer, excluding its own id. Ties are broken by the smaller id.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Shorter
    vectors are zero-padded. Rows are deduplicated, queries with the same id share one result list, and extra columns
    are ignored. The sample of ``sample_size`` queries is used only to calibrate ``probes``.
    """
    candidates = materialise(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k)
    )
    queries = materialise(_filter_valid_vectors(queries))
    dimensions = candidates.union(queries).agg(F.max(size("embedding"))).first()[0] or 1
    hash_bits = max((candidates.count() // CELL_ROWS).bit_length(), 4)
    lsh = CrossPolytopeLsh.draw(dimensions, tables, hash_bits, seed)
    index = materialise(candidates.withColumn("cells", _hash_to_buckets(lsh, 1)))

    sample = (
        queries.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    probes, sampled_recall = _calibrate_probes(lsh, index, sample, k, recall)

    # Queries in sparse regions may find fewer than k neighbours, so retry them with more probes.
    results = [materialise(_search_buckets(lsh, index, queries, probes, k))]
    retry_probes = probes
    while retry_probes < 1 << hash_bits:
        queries = queries.join(
            results[-1].filter(col("rank") == k).selectExpr("query_id AS vec_id"),
            "vec_id",
            "anti",
        )
        if queries.isEmpty():
            break
        retry_probes *= 8
        results.append(
            materialise(_search_buckets(lsh, index, queries, retry_probes, k))
        )
    return NeighbourSearchResult(
        results[0] if len(results) == 1 else _rank_top_k(union_all(results), k),
        probes,
        sampled_recall,
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.select(col("vec_id").cast("long"), "embedding")


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per embedding. Duplicates always tie, so no other id can reach the top k."""
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", id_rank)
        .filter(col("place") <= k + 1)
        .drop("place")
        .distinct()
    )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, scaling each losslessly by a power of two to avoid overflow."""
    column = pa.chunked_array(rows["embedding"]).combine_chunks()
    matrix = np.zeros((len(column), dimensions))
    matrix[np.arange(dimensions) < column.value_lengths().to_numpy()[:, None]] = (
        column.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _hash_to_buckets(lsh: CrossPolytopeLsh, probes: int) -> Column:
    @arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        batches = pa.table({"embedding": embeddings}).to_batches(_HASH_BLOCK)
        buckets = np.vstack(
            [
                lsh.cells(_to_scaled_matrix(batch, lsh.width), probes)
                for batch in batches
            ]
        )
        return lists(buckets.ravel(), np.arange(len(buckets) + 1) * buckets.shape[1])

    return hash_embeddings("embedding")


def _exact_knn(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> pa.Table:
    """Return each query's exact ``k`` nearest neighbours in ``vectors``."""
    results = []
    ids = vectors["vec_id"].to_numpy()
    matrix = _to_scaled_matrix(vectors, dimensions)
    norms = np.linalg.norm(matrix, axis=1)
    for batch in queries.to_batches(_QUERY_BLOCK) if len(ids) else []:
        query_ids = batch["vec_id"].to_numpy()
        query_matrix = _to_scaled_matrix(batch, dimensions)
        norm_products = np.linalg.norm(query_matrix, axis=1)[:, None] * norms
        not_self = query_ids[:, None] != ids
        approx_scores = np.where(
            not_self, query_matrix @ matrix.T / norm_products, -np.inf
        )
        kth = max(len(ids) - k, 0)
        rows, cols = np.nonzero(
            not_self
            & (
                approx_scores
                >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - _ROUNDING
            )
        )
        # Matmul rounding depends on position. Rescore each pair separately so its score is identical in every bucket.
        scores = (query_matrix[rows] * matrix[cols]).sum(axis=1) / norm_products[
            rows, cols
        ]
        order = np.lexsort((ids[cols], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append(
            pa.record_batch(
                [query_ids[rows[top_k]], ids[cols[top_k]], scores[top_k]], schema=_FOUND
            )
        )
    return pa.Table.from_batches(results, _FOUND)


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        found.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _calibrate_probes(
    lsh: CrossPolytopeLsh, index: DataFrame, sample: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the probes per table needed to reach ``recall`` on the query sample, and the recall achieved."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _exact_knn(sample, batch, lsh.width, k).to_batches()

    ground_truth = _rank_top_k(
        index.drop("cells").mapInArrow(brute_force_search, _FOUND_DDL), k
    )
    neighbours = (
        index.join(broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "rank")
        .agg(F.min("cells"))
        .collect()
    )
    probes = 1
    while neighbours:
        query_buckets = lsh.cells(_to_scaled_matrix(sample, lsh.width), probes).tolist()
        probed = dict(zip(sample["vec_id"].to_pylist(), map(set, query_buckets)))
        sampled_recall = sum(
            not probed[query_id].isdisjoint(buckets)
            for query_id, _, buckets in neighbours
        ) / len(neighbours)
        if sampled_recall >= recall or probes >= 1 << lsh.bits:
            return probes, sampled_recall
        probes = ceil(probes * 1.2)
    return probes, 1.0


def _search_buckets(
    lsh: CrossPolytopeLsh, index: DataFrame, queries: DataFrame, probes: int, k: int
) -> DataFrame:
    """Cogroup vectors and queries by bucket and rank the top ``k``. Skewed buckets are salted into a grid of shards."""
    hashed_queries = materialise(
        queries.withColumn("cells", _hash_to_buckets(lsh, probes))
    )
    index_rows, probe_rows = (
        df.select("vec_id", "embedding", explode("cells").alias("cell"))
        for df in (index, hashed_queries)
    )
    entries = index_rows.selectExpr("cell", "true AS is_filed").union(
        probe_rows.selectExpr("cell", "false")
    )
    shard_counts = entries.groupBy("cell").agg(
        F.ceil(count_if("is_filed") / SHARD_ROWS).alias("down"),
        F.ceil(count_if(~col("is_filed")) / SHARD_ROWS).alias("across"),
    )
    skewed_buckets = shard_counts.filter("greatest(down, across) > 1").orderBy(
        expr("-down - across"), "cell"
    )
    skewed_buckets = broadcast(materialise(skewed_buckets.limit(MAX_CROWDED_CELLS)))

    def group_by_shard(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = rows.join(skewed_buckets, "cell", "left")
        salted = salted.withColumn(
            salt_col, pmod(xxhash64("vec_id"), greatest(salt_col, lit(1)))
        )
        salted = salted.withColumn(
            replica_col, explode(sequence(lit(0), greatest(replica_col, lit(1)) - 1))
        )
        return salted.toDF(*salted.columns).groupBy("cell", "down", "across")

    def rerank(shard_queries: pa.Table, shard_vectors: pa.Table) -> pa.Table:
        return _exact_knn(shard_queries, shard_vectors, lsh.width, k)

    shards = group_by_shard(probe_rows, "across", "down").cogroup(
        group_by_shard(index_rows, "down", "across")
    )
    return _rank_top_k(shards.applyInArrow(rerank, _FOUND_DDL), k)
