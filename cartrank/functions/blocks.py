"""Linear algebra on tall-and-skinny matrices stored as DataFrame rows.

The row count (customers) is unbounded, but the width (candidates) is bounded. Tasks therefore convert about a
thousand rows at a time into a dense NumPy block, and only combine results whose size is bounded by the width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf

from cartrank.functions.frames import estimate_num_partitions

BLOCK_ROWS = 1024
# Partial sums are merged with a shuffle when their total cell count exceeds this limit.
MAX_UNMERGED_CELLS = 1_000_000
# Sized so that a task's input is several times larger than its partial sum.
INPUT_BYTES_PER_CELL = 32
# Approximate number of bytes a task buffers before grouping rows by key.
LISTED_BYTES = 1 << 25


def lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def extract_list_field(structs: pa.ListArray, name: str) -> pa.ListArray:
    """Extract one field from lists of structs, preserving the list structure."""
    return to_ragged_lists(structs.flatten().field(name), lengths(structs))


def ranks_to_cell_indices(ranks: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of 1-based ranks to row and column indices."""
    return (
        np.repeat(np.arange(len(ranks)), lengths(ranks)),
        ranks.flatten().to_numpy() - 1,
    )


def ranks_to_row_indices(ranks: pa.ListArray) -> list[np.ndarray]:
    """Convert each row's 1-based ranks to an array of 0-based indices."""
    return np.split(ranks.flatten().to_numpy() - 1, np.cumsum(lengths(ranks))[:-1])


def to_dense(
    ranks: pa.ListArray, width: int, values: pa.ListArray | None = None
) -> np.ndarray:
    """Build a dense block with ``values`` (ones by default) at the given ranks and zeros elsewhere."""
    block = np.zeros((len(ranks), width))
    block[ranks_to_cell_indices(ranks)] = (
        1.0 if values is None else values.flatten().to_numpy()
    )
    return block


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_ragged_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to a list."""
    return to_ragged_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores, highest first, breaking ties by lowest index."""
    if k == 0 or k >= scores.shape[1]:
        return np.argsort(-scores, axis=1, kind="stable")[:, :k].astype(np.int32)
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    above = scores > threshold
    tied = scores == threshold
    ties_needed = k - above.sum(axis=1, keepdims=True)
    columns = np.nonzero(
        above | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= ties_needed))
    )[1].reshape(-1, k)
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1).astype(np.int32)


def iter_blocks(
    batches: Iterator[pa.RecordBatch], rows: int = BLOCK_ROWS
) -> Iterator[list[pa.Array]]:
    """Yield a partition's columns in blocks of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).columns


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce a partition's record batches into batches of about ``LISTED_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= LISTED_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def block_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` on at most ``BLOCK_ROWS`` rows at a time to bound memory use."""

    def apply(*columns):
        starts = range(0, len(columns[0]), BLOCK_ROWS)
        return pa.concat_arrays(
            [
                kernel(*(column.slice(start, BLOCK_ROWS) for column in columns))
                for start in starts
            ]
        )

    return arrow_udf(apply, return_type)


def collect_batch_lists(rows: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """Group a batch by ``keys`` within a task and collect every other column's non-null values into lists."""
    group_ids = np.zeros(len(rows), np.int64)
    for key in keys:
        encoded = rows[key].dictionary_encode("encode")
        composite_key = pa.array(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        group_ids = (
            composite_key.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    grouped = rows.select(keys).take(order[np.diff(group_ids[order], prepend=-1) > 0])
    for name in rows.drop_columns(keys).schema.names:
        valid_indices = order[
            rows[name].is_valid().to_numpy(zero_copy_only=False)[order]
        ]
        sizes = np.bincount(group_ids[valid_indices], minlength=len(grouped))
        grouped = grouped.append_column(
            name, to_ragged_lists(rows[name].take(valid_indices), sizes)
        )
    return grouped


def collect_partial_lists(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a map-side ``collect_list`` of every other column by ``keys``. With no shuffle, a key may span several rows.

    Spark's partial aggregation sorts a task's entire input and spills when it is large. This uses a bounded buffer.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (collect_batch_lists(batch, keys) for batch in coalesce_batches(batches))

    list_columns = (array(name).alias(name) for name in rows.drop(*keys).columns)
    return rows.mapInArrow(
        aggregate_partition, rows.select(*keys, *list_columns).schema.simpleString()
    )


def _partial_sums(
    df: DataFrame,
    add_block: Callable[..., None],
    shape: tuple[int, int],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Sum each partition's blocks, returning the ``row_no`` and compressed ``cells`` of every nonzero row."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for columns in iter_blocks(batches, block_rows):
            add_block(sums, *columns)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        codec = pa.Codec("lz4_raw")
        cells = pa.array(
            (codec.compress(sums[row_no], asbytes=True) for row_no in nonzero_rows),
            pa.binary(),
        )
        yield pa.record_batch({"row_no": nonzero_rows, "cells": cells})

    return df.mapInArrow(sum_partition, "row_no bigint, cells binary")


def _add_partial_sums(sums: np.ndarray, row_numbers: pa.Array, rows: pa.Array) -> None:
    codec = pa.Codec("lz4_raw")
    for row_no, cells in zip(row_numbers.to_pylist(), rows.to_pylist()):
        sums[row_no] += np.frombuffer(codec.decompress(cells, sums[row_no].nbytes))


def aggregate_matrix(
    df: DataFrame,
    add_block: Callable[..., None],
    shape: tuple[int, int],
    num_partitions: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> np.ndarray:
    """Sum all blocks of the DataFrame into a matrix of bounded ``shape``. Empty input returns zeros.

    ``add_block(sums, *columns)`` accumulates one block in place. Each partition shuffles a single partial sum, and
    these are merged row by row across the cluster. ``num_partitions`` defaults to ``estimate_num_partitions``.
    """
    num_partitions = num_partitions or estimate_num_partitions(
        df, least_bytes=INPUT_BYTES_PER_CELL * shape[0] * shape[1]
    )
    partials_df = _partial_sums(
        df.coalesce(num_partitions), add_block, shape, block_rows
    )
    if num_partitions * shape[0] * shape[1] > MAX_UNMERGED_CELLS:
        partials_df = _partial_sums(
            partials_df.repartition("row_no"), _add_partial_sums, shape
        )
    matrix = np.zeros(shape)
    _add_partial_sums(matrix, *partials_df.toArrow().columns)
    return matrix
