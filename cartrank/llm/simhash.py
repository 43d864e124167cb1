"""Cluster near-duplicates by SimHash, using an inverted index of positional bytes with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions. The posting list
for a single byte would hold 1/256 of the corpus, so each index bucket is an intersection of such lists, chosen so that
every pair with that many matching bytes shares a bucket. Within a bucket, matching bytes are counted for each pair, and
candidates that reach the threshold are verified by exact Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from cartrank.functions.frames import array_literal, union_all
from cartrank.llm.components import find_connected_components
from cartrank.llm.corpus import DOC_KEY, with_doc_key, filter_kept_docs
from cartrank.llm.joins import salted_join
from cartrank.llm.texts import (
    Words,
    lengths_to_offsets,
    ascii_lower,
    offsets_to_segment_ids,
    text_udf,
)
from cartrank.sources.scratch import materialise

HASH_SEED = 42
KEY_BYTES = 4
MAX_BUCKET_SIZE = 1024


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``DOC_KEY``, ``fingerprint``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits; no such pair is missed.
    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document. A null id
    represents a component only if it has no other ids. Null texts and texts without words have fingerprint 0, so they
    share a component. Duplicate rows get the same result, and extra columns are ignored. ``max_bucket_size`` only
    limits the work per task.
    """
    fingerprints = materialise(
        with_doc_key(docs).select(
            *DOC_KEY, simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY)
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("size")
        )
    )

    roots = find_connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance, max_bucket_size)
    )
    nodes_with_root = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_with_root = materialise(
        nodes_with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = nodes_with_root.groupBy("root").agg(
        F.min("first").alias("first"), count("*").alias("size")
    )
    labels = salted_join(
        nodes_with_root.select("root", "fingerprint"),
        components,
        "root",
        ["fingerprint"],
    )
    result_columns = col("first.doc_id").alias("component_id"), (
        sort_key == col("first")
    ).alias("kept")
    return salted_join(
        fingerprints, labels, "fingerprint", DOC_KEY, sizes=nodes
    ).select(*DOC_KEY, "fingerprint", *result_columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``find_near_duplicates``."""
    return filter_kept_docs(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of the XXH64 hashes of its ASCII-lowercased word shingles.

    Every occurrence of a shingle is counted. A text shorter than ``shingle_words`` is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.of(ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        offsets = lengths_to_offsets(shingle_counts)
        row_indices = offsets_to_segment_ids(offsets)
        starts = np.arange(offsets[-1]) + (words.bounds - offsets)[row_indices]
        shingles = words.phrases(
            starts, starts + np.minimum(word_counts, shingle_words)[row_indices]
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
        )

        fingerprints = np.zeros(len(texts), np.uint64)
        non_empty = np.flatnonzero(shingle_counts)
        for bit in np.arange(64, dtype=np.uint64):
            votes = np.add.reduceat(hashes >> bit & np.uint64(1), offsets[non_empty])
            fingerprints[non_empty] |= (2 * votes > shingle_counts[non_empty]).astype(
                np.uint64
            ) << bit
        return pa.array(fingerprints.view(np.int64))

    return text_udf(compute_fingerprints, "long")(text)


def build_index_masks(max_distance: int) -> list[int]:
    """Build bit masks of byte positions such that any ``8 - max_distance`` positions contain at least one mask."""
    if not 0 <= max_distance < 8:
        raise ValueError("fingerprints more than 7 bits apart need not share a byte")
    min_shared_bytes = 8 - max_distance
    candidates = [
        set(positions)
        for positions in combinations(range(8), min(min_shared_bytes, KEY_BYTES))
    ]
    uncovered, masks = [
        set(positions) for positions in combinations(range(8), min_shared_bytes)
    ], []
    while uncovered:
        best = max(
            candidates,
            key=lambda candidate: sum(
                candidate <= positions for positions in uncovered
            ),
        )
        uncovered = [positions for positions in uncovered if not best <= positions]
        masks.append(
            int.from_bytes(
                bytes(0xFF * (position in best) for position in range(8)), signed=True
            )
        )
    return masks


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that give the same components as all near-duplicate pairs.

    An index bucket is keyed by a ``mask`` and its members' masked ``bits``. Oversized buckets are split with more
    selective masks until all fit, so a task never holds more than ``max_bucket_size`` members of one bucket.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            f"lists of {2**max_distance} members can be too alike to be narrowed"
        )

    def build_postings(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("fingerprint", explode(masks).alias("mask"))
        return masked.select(
            "fingerprint", expr("struct(mask, fingerprint & mask AS bits) AS list")
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_bucket_members(batch["members"], max_distance) for batch in batches
        )

    postings, bounded_postings = (
        build_postings(
            fingerprints, array_literal(build_index_masks(max_distance), "long")
        ),
        [],
    )
    while True:
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        buckets = (
            postings.groupBy("list")
            .agg(count("*").alias("size"), varying_bits)
            .filter(col("size") > max_bucket_size)
        )
        oversized_buckets = materialise(
            buckets.select(
                "list", "size", _refine_masks(max_distance).alias("narrower")
            )
        )
        if oversized_buckets.isEmpty():
            break
        flagged = materialise(
            salted_join(postings, oversized_buckets, "list", ["fingerprint"], "left")
        )
        bounded_postings.append(flagged.filter("size IS NULL"))
        postings = build_postings(flagged, col("narrower")).distinct()
    members = collect_list("fingerprint").alias("members")
    buckets = union_all(
        level.repartition("list").groupBy("list").agg(members)
        for level in [*bounded_postings, postings]
    )
    return (
        buckets.filter("size(members) > 1")
        .select("members")
        .mapInArrow(build_edges, "one long, other long")
    )


def _refine_masks(max_distance: int) -> Column:
    """Split a bucket's varying bits into ``max_distance + 1`` bands. Near-duplicates match on at least one band."""
    num_bands = max_distance + 1
    zero = lit(0).cast("long")
    varying_bits = expr(
        "filter(transform(sequence(0, 63), place -> varying & shiftleft(1L, place)), bit -> bit != 0)"
    )

    def build_mask(band: int) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % num_bands == band)
        return aggregate(
            band_bits, zero, lambda acc, bit: acc.bitwiseOR(bit)
        ).bitwiseOR(col("list.mask"))

    return array(*map(build_mask, range(num_bands)))


def _link_bucket_members(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Filter each bucket's pairs by shared byte count and verify their distance. Emit at most one edge per member."""
    members = buckets.flatten().to_numpy()
    offsets = lengths_to_offsets(buckets.value_lengths().to_numpy())
    left = np.arange(len(members))
    bucket_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    parents = left.copy()
    for gap in range(1, np.diff(offsets).max(initial=0)):
        left = left[left + gap < bucket_ends[left]]
        diff_bits = (members[left] ^ members[left + gap]).view(np.uint64)
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        candidates = np.flatnonzero(shared_bytes >= 8 - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_sets(parents, verified, verified + gap)
    roots = _find_roots(parents, np.arange(len(members)))
    is_child = roots != np.arange(len(members))
    return pa.record_batch(
        {"one": members[is_child], "other": members[roots[is_child]]}
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parents[np.maximum(left, right)] = np.minimum(left, right)
