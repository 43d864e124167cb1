"""Sorting for tables with wide, repetitive rows, shuffling compressed batches instead of individual rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from cartrank.functions.blocks import coalesce_batches
from cartrank.functions.frames import estimate_num_partitions

# Rows sampled per range partition to compute the bounds.
SAMPLES_PER_RANGE = 50
# Approximate per-row memory multiplier for sorting, relative to a typical stage.
_SORT_GROWTH = 8
# Above this limit, a batch has too few rows per range to benefit from compression.
MAX_COMPRESSED_RANGES = 2000


def _compute_range_bounds(keys_df: DataFrame, num_ranges: int) -> pa.Table:
    """Sample (value, ``_tie``) bounds that split the rows into ranges of roughly equal size."""
    sample = (
        keys_df.orderBy(xxhash64("_tie"))
        .limit(SAMPLES_PER_RANGE * num_ranges)
        .toArrow()
    )
    return sample.take(_sort_indices(sample)[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])


def _sort_indices(keys: pa.Table) -> np.ndarray:
    sort_keys = [(name, "ascending") for name in keys.column_names]
    return pc.sort_indices(
        keys.combine_chunks(), sort_keys, null_placement="at_start"
    ).to_numpy()


def _serialize_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    dictionary_columns = table.drop_columns("_tie").column_names
    encoding = {"_tie": "DELTA_BINARY_PACKED"}
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=dictionary_columns,
        column_encoding=encoding,
    )
    return sink.getvalue().to_pybytes()


def stable_sort(df: DataFrame, column: str) -> DataFrame:
    """Sort by ``column``, nulls first, preserving the input order of ties.

    Each task shuffles its rows for a range as compressed columnar batches. The number of ranges scales with the input
    so that each can be sorted in memory. Skewed values are split across several ranges.
    """
    indexed_df = df.withColumn("_tie", monotonically_increasing_id())
    keys = [column, "_tie"]
    num_ranges = estimate_num_partitions(df, growth=_SORT_GROWTH)
    if num_ranges > MAX_COMPRESSED_RANGES or dict(df.dtypes)[column] not in (
        "string",
        "timestamp_ntz",
        "int",
        "bigint",
    ):
        return (
            indexed_df.repartitionByRange(num_ranges, *keys)
            .sortWithinPartitions(keys)
            .drop("_tie")
        )
    bounds = _compute_range_bounds(indexed_df.select(keys), num_ranges)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, coalesce_batches(batches)):
            order = _sort_indices(
                pa.concat_tables(
                    [table.select(keys), bounds], promote_options="permissive"
                )
            )
            splits = enumerate(
                pairwise([-1, *np.flatnonzero(order >= len(table)), len(order)])
            )
            range_indices = {
                range_id: order[prev + 1 : end]
                for range_id, (prev, end) in splits
                if end > prev + 1
            }
            packed = [
                _serialize_rows(table.take(indices))
                for indices in range_indices.values()
            ]
            yield pa.record_batch({"range": list(range_indices), "packed": packed})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in (packed for batch in batches for packed in batch["packed"]):
            yield from pq.ParquetFile(packed.as_buffer()).iter_batches(
                use_threads=False
            )

    packed_df = indexed_df.mapInArrow(pack, "range bigint, packed binary")
    shuffled_df = packed_df.repartitionById(
        len(bounds) + 1, col("range").cast("int")
    ).mapInArrow(unpack, indexed_df.schema)
    return shuffled_df.sortWithinPartitions(keys).drop("_tie")
