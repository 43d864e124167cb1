"""Helpers for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEAVY_TASK_BYTES = 1 << 25
MAX_TASKS = 200_000
# Sentinel that Spark reports for a source of unknown size.
_UNKNOWN_BYTES = 2**63 - 1


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Create an array literal that is sent to the JVM in one call, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def explode_with_position(frame: DataFrame, array_column: str, alias: str) -> DataFrame:
    """Explode an array column, adding each element as ``alias`` and its 0-based position as ``place``."""
    # Exploding the column directly would make Spark add an emptiness check and evaluate the column twice.
    return frame.selectExpr(
        "*", f"posexplode(coalesce({array_column}, array())) AS (place, {alias})"
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def union_with_tag(frames: Mapping[Any, DataFrame], tag_column: str) -> DataFrame:
    """Union the DataFrames, prepending each one's key as ``tag_column``."""
    return union_all(
        frame.select(lit(key).alias(tag_column), "*") for key, frame in frames.items()
    )


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, or the explicitly configured shuffle partition count if larger."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def estimate_num_partitions(
    frame: DataFrame, least_bytes: int = 0, growth: int = 1
) -> int:
    """Estimate an expensive stage's partition count: ``get_cluster_parallelism``, or more for large source files.

    For stages with high per-task overhead, ``least_bytes`` sets the minimum input per task when adding partitions.
    For stages that use much more memory than they read, ``growth`` multiplies the source size.
    """
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    max_scan_bytes = max(
        {scan.relation().sizeInBytes() for scan in scans} - {_UNKNOWN_BYTES}, default=0
    )
    partitions_by_size = growth * max_scan_bytes // max(HEAVY_TASK_BYTES, least_bytes)
    return max(
        get_cluster_parallelism(frame.sparkSession), min(partitions_by_size, MAX_TASKS)
    )


def repartition_for_compute(
    frame: DataFrame, *keys: Column | str, growth: int = 1
) -> DataFrame:
    """Hash-partition rows across the cluster before a compute-intensive stage.

    Adaptive query execution sizes partitions by input bytes and would give such a stage too few tasks.
    After a join or aggregation on the same key, pass a hash of that key. Otherwise Spark drops the shuffle as
    redundant and coalesces the previous shuffle's partitions anyway.
    """
    return frame.repartition(estimate_num_partitions(frame, growth=growth), *keys)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
