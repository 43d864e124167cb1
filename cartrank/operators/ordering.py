"""Exact quantiles, global row numbers and top-N queries that avoid moving a whole table to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from math import ceil, floor
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from cartrank.functions.frames import create_small_df
from cartrank.sources.scratch import materialise

HISTOGRAM_BITS = 14
# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


class _Bucket(NamedTuple):
    """A histogram bucket of ``rows`` values, with observed minimum ``low`` and maximum ``high``."""

    low: int
    high: int
    rows: int


class OrderStatistics:
    """Exact order statistics of an integer column, computed without sorting it.

    Each pass builds a histogram with a bounded number of buckets and refines those containing the requested
    positions. Only counts are shuffled, so heavily skewed values add no cost.
    Small integers take one pass, timestamps two or three, and any input at most five.

    If ``value`` is derived from a stored column, ``range_predicate`` can translate a value range into a filter on that
    column. Predicate pushdown then limits later passes to the parts of the files that overlap their buckets.
    """

    def __init__(
        self,
        df: DataFrame,
        value: Column,
        range_predicate: Callable[[int, int], Column] | None = None,
    ) -> None:
        self._rows = df.withColumn("value", value.cast("bigint"))
        self._stored_between = range_predicate
        # The value range is not yet known, so bucket by leading bits to bound the number of buckets.
        shift = f"greatest(int(log2(abs(double(value)) + 1)) - {HISTOGRAM_BITS}, 0) AS shift"
        self._coarse = self._histogram(
            self._rows.selectExpr("value", shift), "shift", "shiftright(value, shift)"
        )
        self.count = sum(bucket.rows for bucket in self._coarse)

    def at(self, positions: Iterable[int]) -> dict[int, int]:
        """Return the values at the given zero-based positions in sort order."""
        pending = {
            position: self._locate(self._coarse, position) for position in positions
        }
        resolved = {}
        while True:
            for position, (bucket, offset) in list(pending.items()):
                if bucket.low == bucket.high or offset in (0, bucket.rows - 1):
                    resolved[position] = bucket.high if offset else bucket.low
                    del pending[position]
            if not pending:
                return resolved
            sub_buckets = self._split({bucket for bucket, _ in pending.values()})
            pending = {
                position: self._locate(
                    [child for child in sub_buckets if child.low >= bucket.low], offset
                )
                for position, (bucket, offset) in pending.items()
            }

    def quantiles(self, probabilities: Sequence[float]) -> list[Fraction | None]:
        """Return linearly interpolated quantiles as exact fractions, or None for each if the column is empty."""
        if not self.count:
            return [None] * len(probabilities)
        positions = [
            Fraction(str(probability)) * (self.count - 1)
            for probability in probabilities
        ]
        values = self.at(
            {round_fn(pos) for pos in positions for round_fn in (floor, ceil)}
        )
        return [
            values[floor(pos)] + (values[ceil(pos)] - values[floor(pos)]) * (pos % 1)
            for pos in positions
        ]

    def _split(self, buckets: set[_Bucket]) -> list[_Bucket]:
        df, branches = self._rows, []
        if self._stored_between:
            df = df.filter(
                reduce(
                    or_, (self._stored_between(low, high) for low, high, _ in buckets)
                )
            )
        for low, high, _ in buckets:
            step = ((high - low) >> HISTOGRAM_BITS) + 1
            branches.append(
                f"WHEN value >= {low}L AND value <= {high}L THEN value - (value - {low}L) % {step}"
            )
        # Set out-of-range values to null instead of filtering them, so a derived column is evaluated only once.
        bucketed = df.selectExpr("value", f"CASE {' '.join(branches)} END AS start")
        return self._histogram(
            bucketed.selectExpr("start", "if(start IS NULL, NULL, value) AS value"),
            "start",
        )

    @staticmethod
    def _histogram(df: DataFrame, *bucket_exprs: str) -> list[_Bucket]:
        bucket_stats = df.groupBy(*map(expr, bucket_exprs)).agg(
            F.min("value"), F.max("value"), count("value")
        )
        return sorted(_Bucket(*row[-3:]) for row in bucket_stats.collect() if row[-1])

    @staticmethod
    def _locate(buckets: list[_Bucket], position: int) -> tuple[_Bucket, int]:
        for bucket in buckets:
            if position < bucket.rows:
                return bucket, position
            position -= bucket.rows
        raise IndexError("position lies beyond the last value")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    wanted: Column | None = None,
) -> DataFrame:
    """Add inclusive running totals of non-negative integer ``amounts``. ``order_by`` must be a unique sort key.

    Rows are range-partitioned, and each partition is summed independently, then offset by the totals of preceding
    partitions. Rows that fail the optional ``wanted`` filter count towards the totals but are not returned.
    """
    names = list(amounts)
    wanted = lit(True) if wanted is None else wanted

    def cumsum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                sums = totals[name] + np.cumsum(batch[name].to_numpy())
                batch, totals[name] = (
                    batch.set_column(
                        batch.schema.names.index(name), name, pa.array(sums)
                    ),
                    sums[-1],
                )
            yield batch.append_column(
                "_ends_batch", pa.array(np.arange(batch.num_rows) == batch.num_rows - 1)
            )

    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumns(
        {name: amount.cast("bigint") for name, amount in amounts.items()}
    )
    summed = sorted_df.mapInArrow(
        cumsum_partition, sorted_df.withColumn("_ends_batch", lit(True)).schema
    )
    # Materialise only the matching rows and the last row of each batch, which is needed for the partition totals.
    summed = materialise(
        summed.withColumn("_range", spark_partition_id()).filter(
            wanted | col("_ends_batch")
        )
    )

    return _add_range_offsets(summed, wanted, names).select(*df.columns, *names)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add global row numbers starting at 1. ``order_by`` must be a unique sort key."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_row_number = monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    numbered = materialise(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), output_col: local_row_number}
        )
    )
    return _add_range_offsets(numbered, lit(True), [output_col]).select(
        *df.columns, output_col
    )


def _add_range_offsets(
    df: DataFrame, wanted: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Filter by ``wanted`` and offset the running totals by the totals of preceding ``_range`` partitions."""
    offsets, prefix_sums = [], [0] * len(sum_cols)
    for partition_id, *totals in sorted(df.groupBy("_range").max(*sum_cols).collect()):
        offsets.append((partition_id, prefix_sums))
        prefix_sums = [offset + total for offset, total in zip(prefix_sums, totals)]
    offsets_df = broadcast(
        create_small_df(df.sparkSession, offsets, "_range int, _before array<bigint>")
    )
    running_totals = {
        name: col(name) + col("_before")[index] for index, name in enumerate(sum_cols)
    }
    return df.filter(wanted).join(offsets_df, "_range").withColumns(running_totals)


def top_n_rows(
    df: DataFrame, sort_keys: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the ``n`` rows with the smallest ``sort_keys``, ranked from 1 in a new first column."""
    key = struct(*(part.alias(f"part_{index}") for index, part in enumerate(sort_keys)))
    top_rows = (
        df.select(key.alias("key"), struct(*df.columns).alias("row"))
        .orderBy("key")
        .limit(n)
    )
    collected = top_rows.agg(
        sort_array(collect_list(struct("key", "row"))).alias("rows")
    )
    return collected.select(posexplode("rows.row")).select(
        (col("pos") + 1).alias(rank_col), "col.*"
    )


def top_n_per_group(
    df: DataFrame,
    partition_by: str | list[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark applies the limit in each task before the shuffle, so skewed groups are truncated map-side.
    """
    row_number = F.row_number().over(
        Window.partitionBy(partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)
