"""Pack pieces into training sequences using best-fit decreasing, with lower bounds as optimality certificates.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. Dual feasible
functions give a lower bound on its bin count. A partition that meets its bound is optimal and final. The rest are
paired, and each pair repacks the pieces from its underfilled bins and redistributes the resulting bins.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cartrank.functions.frames import union_all
from cartrank.llm.corpus import unpack_row, pack_row
from cartrank.llm.texts import lengths_to_offsets
from cartrank.sources.scratch import materialise

PARTITION_PIECES = 20_000

_STAIRCASES = 24
_NEIGHBOURHOOD = 1024


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces``, and ``certificates`` listing each ``partition`` with its ``bins`` and ``lower_bound``."""

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per sequence with its concatenated token ids and piece offsets. Requires ``token_ids``."""
        parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
            "parts"
        )
        token_ids = aggregate(
            "parts", lit(b""), lambda acc, part: concat(acc, part["token_ids"])
        )
        columns = {
            "doc_ids": col("parts.doc_id"),
            "offsets": col("parts.offset"),
            "token_ids": token_ids,
        }
        return (
            self.pieces.groupBy("sequence_id")
            .agg(parts)
            .withColumns(columns)
            .drop("parts")
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = 2,
) -> PackingResult:
    """Assign each row (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset`` within that sequence.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Every row is packed exactly once, even with
    a duplicate or null id. Input columns are preserved unless an output column overwrites them. Ties in length are
    broken by a hash of id and piece, and skewed ids are spread across all partitions. Raises ``ValueError`` if a length
    is null or outside 1 to ``capacity``. Exchange rounds never increase the number of sequences.
    """
    item_id = monotonically_increasing_id()
    hash_key = xxhash64("doc_id", "piece", when(isnull("doc_id"), item_id))
    rows = materialise(
        pieces.select(
            pack_row(),
            item_id.alias("item"),
            col("length").cast("long"),
            hash_key.alias("draw"),
        )
    )
    num_pieces, num_valid = rows.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if num_valid < num_pieces:
        raise ValueError(
            f"{num_pieces - num_valid} pieces do not have a length from 1 to {capacity}"
        )

    def pack_partition(items: pa.Table) -> pa.Table:
        items, partition = _sort_longest_first(items), items["partition"][0].as_py()
        return _build_partition_result(
            items, best_fit(items["length"].to_numpy(), capacity), partition, capacity
        )

    def repack_pair(items: pa.Table) -> pa.Table:
        return _repack_partition_pair(_sort_longest_first(items), capacity)

    schema = "item long, length long, draw long, partition long, bin long, offset long, bins long, lower_bound long"
    partitioned = _assign_partitions(
        rows.drop("row"), num_pieces // partition_pieces + 1, most=2 * partition_pieces
    )
    packed = materialise(
        partitioned.groupBy("partition").applyInArrow(pack_partition, schema)
    )
    finalised = []
    for attempt in range(exchanges):
        pairs = materialise(_pair_suboptimal_partitions(packed, attempt))
        if pairs.isEmpty():
            break
        finalised.append(packed.join(pairs, "partition", "left_anti"))
        packed = materialise(
            packed.join(pairs, "partition")
            .groupBy("pair")
            .applyInArrow(repack_pair, schema)
        )

    packed = union_all([*finalised, packed])
    assignments = packed.select(
        "item", (shiftleft("partition", 32) + col("bin")).alias("sequence_id"), "offset"
    )
    certificates = packed.select("partition", "bins", "lower_bound").distinct()
    return PackingResult(
        unpack_row(rows.join(assignments, "item"), "sequence_id", "offset"),
        certificates,
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in input order, to the fullest bin it fits in and return the bin ids."""
    bin_ids, num_bins = [], 0
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    for length in lengths.tolist():
        # Bit r of ``free_space_mask`` is set while some bin has exactly r tokens free.
        if feasible_mask := free_space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        bin_ids.append(bin_id)
    return np.array(bin_ids, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual feasible function transforms lengths so that any set that fits in a bin still fits, so the transformed total
    gives a bound. This evaluates the identity and the staircase functions of Fekete and Schepers (2001) at every
    threshold, after dropping lengths below the threshold and rounding up those that leave less free space than it.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    counts_below = lengths_to_offsets(counts)
    num_rounded_up = len(lengths) - counts_below[capacity - thresholds + 1]
    dual_functions = [sizes]
    for num_steps in range(1, _STAIRCASES + 1):
        step, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        dual_functions.append(
            np.where(remainder == 0, num_steps * sizes, step * capacity)
        )
    best_bound = 0
    for transformed_sizes in dual_functions:
        prefix_sums = lengths_to_offsets(transformed_sizes * counts)
        mid_range_sums = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        best_bound = max(
            best_bound,
            int(
                (
                    num_rounded_up - (-mid_range_sums // transformed_sizes[capacity])
                ).max()
            ),
        )
    return best_bound


def _assign_partitions(items: DataFrame, num_partitions: int, most: int) -> DataFrame:
    """Add a ``partition`` from the ``draw`` hash. Duplicate ids collide, so rehash partitions over ``most`` rows."""
    partitioned = items.withColumn("partition", pmod("draw", lit(num_partitions)))
    skewed_partitions = materialise(
        partitioned.groupBy("partition").count().filter(col("count") > most)
    )
    if skewed_partitions.isEmpty():
        return partitioned
    hash_key = when(isnull("count"), col("draw")).otherwise(xxhash64("item"))
    return partitioned.join(skewed_partitions, "partition", "left").select(
        *items.columns, pmod(hash_key, lit(num_partitions)).alias("partition")
    )


def _sort_longest_first(items: pa.Table) -> pa.Table:
    return items.sort_by([("length", "descending"), ("draw", "ascending")])


def _build_partition_result(
    items: pa.Table, bin_ids: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Return a partition's items with 0-based bin ids, offsets, and the partition's bin count and lower bound."""
    order = np.argsort(bin_ids, kind="stable")
    items, (_, first_rows, bin_ids) = items.take(order), np.unique(
        bin_ids[order], return_index=True, return_inverse=True
    )
    lengths = items["length"].to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    certificate = {
        "partition": partition,
        "bins": len(first_rows),
        "lower_bound": lower_bound(lengths, capacity),
    }
    columns = {name: items[name] for name in ("item", "length", "draw")}
    columns |= {"bin": bin_ids, "offset": starts - starts[first_rows][bin_ids]}
    return pa.table(
        columns
        | {name: np.full(len(items), value) for name, value in certificate.items()}
    )


def _pair_suboptimal_partitions(packed: DataFrame, attempt: int) -> DataFrame:
    """Randomly pair partitions above their lower bound under a ``pair`` id. Unpaired partitions keep their packing."""
    suboptimal = packed.filter("bins > lower_bound").select("partition").distinct()
    pairing_group = expr(f"partition div {_NEIGHBOURHOOD}")
    row_num = row_number().over(
        Window.partitionBy(pairing_group).orderBy(xxhash64("partition", lit(attempt)))
    )
    paired = suboptimal.withColumn(
        "pair", pairing_group * _NEIGHBOURHOOD + shiftright(row_num - 1, 1)
    )
    return (
        paired.withColumn("size", count("*").over(Window.partitionBy("pair")))
        .filter("size = 2")
        .drop("size")
    )


def _repack_partition_pair(items: pa.Table, capacity: int) -> pa.Table:
    """Repack and redistribute the underfilled bins of two partitions, unless that would increase the bin count."""
    lengths = items["length"].to_numpy()
    partitions, partition_indices = np.unique(
        items["partition"].to_numpy(), return_inverse=True
    )
    bin_ids = 2 * items["bin"].to_numpy() + partition_indices
    is_underfilled = np.bincount(bin_ids, lengths)[bin_ids] < capacity
    new_bin_ids = best_fit(lengths[is_underfilled], capacity)
    if len(np.unique(new_bin_ids)) <= len(np.unique(bin_ids[is_underfilled])):
        bin_ids[is_underfilled] = bin_ids.max() + 1 + new_bin_ids
    return pa.concat_tables(
        _build_partition_result(
            items.filter(bin_ids % 2 == index),
            bin_ids[bin_ids % 2 == index],
            partition,
            capacity,
        )
        for index, partition in enumerate(partitions)
    )
