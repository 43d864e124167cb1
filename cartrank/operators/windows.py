"""The chronological split into train, validation and held-out test windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    countDistinct,
    lit,
    when,
)

from cartrank.functions.clock import datetime_of, timestamp_literal, to_micros
from cartrank.functions.frames import create_small_df
from cartrank.operators.ordering import OrderStatistics

WINDOWS = ("train", "validation", "test")

Cutoff = datetime | Fraction | None


@dataclass(frozen=True)
class TimeSplit:
    """Two cutoffs on a time column; both are None for an empty dataset.

    'train' covers ``time < t1``, 'validation' ``t1 <= time < t2`` and 'test' ``time >= t2``.
    'history' is everything before ``t2``.
    """

    time: str
    t1: Cutoff
    t2: Cutoff

    @classmethod
    def of_timestamps(
        cls, df: DataFrame, time_col: str, quantiles: Sequence[float]
    ) -> TimeSplit:
        """Split at exact quantiles of a timestamp column, rounded to the nearest microsecond."""

        def build_range_filter(low: int, high: int) -> Column:
            return col(time_col).between(
                timestamp_literal(datetime_of(low)),
                timestamp_literal(datetime_of(high)),
            )

        cutoffs = OrderStatistics(
            df, to_micros(col(time_col)), build_range_filter
        ).quantiles(quantiles)
        return cls(
            time_col,
            *(
                None if micros is None else datetime_of(round(micros))
                for micros in cutoffs
            ),
        )

    @classmethod
    def of_integers(
        cls, df: DataFrame, time_col: str, quantiles: Sequence[float]
    ) -> TimeSplit:
        """Split at exact quantiles of an integer column, such as an order number."""
        return cls(time_col, *OrderStatistics(df, col(time_col)).quantiles(quantiles))

    def within(self, window: str) -> Column:
        """Return the filter for rows in the named window."""
        time = col(self.time)
        t1 = _boundary(self.t1)
        t2 = _boundary(self.t2)
        match window:
            case "train":
                return time < t1
            case "validation":
                return (time >= t1) & (time < t2)
            case "test":
                return time >= t2
            case "history":
                return time < t2
        raise ValueError(f"unknown window {window!r}")

    def window_name(self) -> Column:
        return coalesce(*(when(self.within(window), window) for window in WINDOWS))


def _boundary(cutoff: Cutoff) -> Column:
    if isinstance(cutoff, datetime):
        return timestamp_literal(cutoff)
    return lit(None if cutoff is None else ceil(cutoff))


def summarize_windows(df: DataFrame, split: TimeSplit) -> DataFrame:
    """Return the row count, time range and distinct customer and item counts per window, including empty windows."""
    stats_df = df.groupBy(split.window_name().alias("split_name")).agg(
        count("*").alias("purchases"),
        F.min(split.time).alias("first_time"),
        F.max(split.time).alias("last_time"),
        countDistinct("customer_id").alias("customers"),
        countDistinct("stock_code").alias("items"),
    )
    windows_df = create_small_df(df.sparkSession, zip(WINDOWS), "split_name string")
    return windows_df.join(broadcast(stats_df), "split_name", "left").fillna(
        0, ["purchases", "customers", "items"]
    )
