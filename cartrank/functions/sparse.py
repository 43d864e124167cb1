"""Sparse rows of a narrow matrix, each packed into two binary values.

Spark shuffles a packed row as one record at a few bytes per cell, whereas one record per cell would repeat the keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cartrank.functions.blocks import iter_blocks, ranks_to_cell_indices

PACKED_ROW = "struct<columns: binary, values: binary>"

# Coordinate (COO) format: row indices, column indices and values.
Cells = tuple[np.ndarray, np.ndarray, np.ndarray]

_COLUMN, _VALUE = np.dtype("<u2"), np.dtype("<f8")


def to_binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split a flat numeric array into binary values, with element counts given by ``sizes``."""
    offsets = (np.append(0, np.cumsum(sizes)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def from_binary(packed: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Decode binary values into one flat numeric array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def pack(block: np.ndarray) -> pa.StructArray:
    """Encode each row's nonzero cells as a ``PACKED_ROW``."""
    rows, columns = np.nonzero(block != 0)
    return pack_cells((rows, columns, block[rows, columns]), len(block))


def pack_cells(cells: Cells, num_rows: int) -> pa.StructArray:
    """Encode cells as ``num_rows`` ``PACKED_ROW`` structs. The cells must be sorted by row."""
    rows, columns, values = cells
    sizes = np.bincount(rows, minlength=num_rows)
    fields = [
        to_binary(array, sizes)
        for array in (columns.astype(_COLUMN), values.astype(_VALUE))
    ]
    return pa.StructArray.from_arrays(fields, ["columns", "values"])


def unpack(packed: pa.StructArray) -> Cells:
    """Decode packed rows into row indices, column indices and values."""
    columns = packed.field("columns")
    values = packed.field("values")
    rows = np.repeat(
        np.arange(len(packed)), pc.binary_length(columns).to_numpy() // _COLUMN.itemsize
    )
    return rows, from_binary(columns, _COLUMN), from_binary(values, _VALUE)


def pack_ranks(ranks: pa.ListArray, width: int) -> pa.Array:
    """Encode each list of 1-based ranks as a ``width``-bit bitmap, whose size is independent of list length."""
    block = np.zeros((len(ranks), width), bool)
    block[ranks_to_cell_indices(ranks)] = True
    bits = np.packbits(block, axis=1)
    return to_binary(bits.ravel(), np.full(len(bits), bits.shape[1]))


def unpack_ranks(packed: pa.Array, width: int) -> np.ndarray:
    """Decode rank bitmaps into a dense boolean block."""
    return np.unpackbits(
        from_binary(packed, np.uint8).reshape(len(packed), -1), axis=1, count=width
    ).view(bool)


def iter_reduced_blocks(
    batches: Iterator[pa.RecordBatch],
    keys: list[str],
    get_cells: Callable[..., Cells],
    reducer: np.ufunc,
    width: int,
) -> Iterator[tuple]:
    """Reduce each block's cells by key within a partition sorted by ``keys``, which must be its leading columns.

    Yields the block's columns, the distinct keys, each row's group index and one dense row per key. The last group may
    span blocks, so its key and partial result are carried into the next block.
    """
    carry_key, carry_row = [], np.zeros((0, width))
    for columns in iter_blocks(batches):
        key_batch = pa.concat_batches(
            [*carry_key, pa.record_batch(columns[: len(keys)], names=keys)]
        )
        key_changes = [
            pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            for key in key_batch.columns
        ]
        is_group_start = np.append(True, np.any(key_changes, axis=0))
        group_ids, key_batch = np.cumsum(is_group_start)[
            len(carry_row) :
        ] - 1, key_batch.filter(is_group_start)
        block = np.zeros((len(key_batch), width))
        block[: len(carry_row)] = carry_row
        row_indices, column_indices, values = get_cells(*columns[len(keys) :])
        reducer.at(
            block.ravel(), group_ids[row_indices] * width + column_indices, values
        )
        yield columns, key_batch, group_ids, block
        carry_key = [key_batch.take([len(key_batch) - 1])]
        carry_row = block[-1:]


def reduce_cells_by_key(
    df: DataFrame,
    keys: Sequence[str],
    get_cells: Callable[..., Cells],
    reducer: np.ufunc,
    width: int,
) -> DataFrame:
    """Aggregate cells by ``keys`` with ``reducer``, starting from zeros, into a packed ``cells`` column.

    ``df`` must be partitioned by the keys, which must be non-null. ``get_cells`` extracts cells from a block of the
    non-key columns. Each task holds one block in memory at a time, regardless of group size.
    """
    keys = list(keys)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_group = []
        for _, key_batch, _, block in iter_reduced_blocks(
            batches, keys, get_cells, reducer, width
        ):
            if len(key_batch) > 1:
                yield key_batch[:-1].append_column("cells", pack(block[:-1]))
            last_group = [
                key_batch.take([len(key_batch) - 1]).append_column(
                    "cells", pack(block[-1:])
                )
            ]
        yield from last_group

    sorted_df = df.select(*keys, *df.drop(*keys).columns).sortWithinPartitions(keys)
    key_fields = (f"{name} {dtype}" for name, dtype in sorted_df.dtypes[: len(keys)])
    return sorted_df.mapInArrow(
        reduce_partition, f"{', '.join(key_fields)}, cells {PACKED_ROW}"
    )
