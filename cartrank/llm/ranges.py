"""Range-partitioned sorting and distributed prefix sums using only native DataFrame functions."""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from cartrank.functions.frames import array_literal, get_cluster_parallelism

ROWS_PER_RANGE = 500_000
RANGES_PER_TASK = 4
MAX_RANGES = 1 << 15
SAMPLES_PER_RANGE = 16


def estimate_num_ranges(spark: SparkSession, num_rows: int) -> int:
    """Estimate the number of ranges needed to saturate the cluster and keep each range small."""
    return min(
        max(
            RANGES_PER_TASK * get_cluster_parallelism(spark), num_rows // ROWS_PER_RANGE
        ),
        MAX_RANGES,
    )


def exclusive_running_sum(
    value_col: str, partition_by: Sequence[Column | str], order_by: Sequence[str]
) -> Column:
    """Sum ``value_col`` over the preceding rows of the window partition, excluding the current row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


@dataclass(frozen=True)
class KeyRanges:
    """Split points that partition binary keys into roughly equal ranges. They affect load balance, never results."""

    splits: Sequence[bytes]

    @classmethod
    def of(cls, df: DataFrame, key_col: str) -> KeyRanges:
        """Build ranges for a column of mostly distinct keys, from a sample whose size is bounded by ``MAX_RANGES``."""
        num_rows = df.count()
        num_ranges = estimate_num_ranges(df.sparkSession, num_rows)
        sample_size = num_ranges * SAMPLES_PER_RANGE
        sample = (
            df.select(key_col)
            .filter(pmod(xxhash64(key_col), lit(max(num_rows, 1))) < sample_size)
            .limit(2 * sample_size)
        )
        keys = sorted({bytes(row[0]) for row in sample.collect()})
        return cls(keys[:: len(keys) // num_ranges + 1])

    def number(self, key: Column) -> Column:
        """Return the range index of ``key``: the number of splits at or below it, found by binary search."""
        splits = array_literal(
            (b64encode(split).decode() for split in self.splits), "binary"
        )
        strides = array_literal(
            (1 << bit for bit in reversed(range(len(self.splits).bit_length()))), "int"
        )
        return aggregate(
            strides,
            lit(0),
            lambda index, stride: index
            + when(get(splits, index + stride - 1) <= key, stride).otherwise(0),
        )


def with_rank(df: DataFrame, key_col: str) -> DataFrame:
    """Add a 0-based global ``rank`` by a unique binary key. Only per-range counts are shuffled to a single task."""
    bucketed = df.withColumns(
        {"range": KeyRanges.of(df, key_col).number(col(key_col)), "rows": lit(1)}
    )
    range_counts = bucketed.groupBy("range").agg(count("*").alias("rows"))
    range_offsets = range_counts.select(
        "range", exclusive_running_sum("rows", [], ["range"]).alias("rank")
    )
    ranked = bucketed.join(range_offsets, "range").withColumn(
        "rank", col("rank") + exclusive_running_sum("rows", ["range"], [key_col])
    )
    return ranked.drop("range", "rows")
