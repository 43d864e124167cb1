from __future__ import annotations

import time
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col

from cartrank.functions import blocks, clock, values
from cartrank.functions.concurrency import locked_cached_property, map_concurrently
from cartrank.functions.frames import array_literal, create_small_df


def test_timestamp_arithmetic_is_exact_and_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 58, 500),
        datetime(9999, 1, 3, 23),
    ]
    ts_col = col("moment")
    df = create_small_df(spark, zip(timestamps), "moment timestamp_ntz").select(
        clock.to_micros(ts_col),
        clock.days_between(clock.timestamp_literal(clock.EPOCH), ts_col),
        clock.week_ending(ts_col),
    )
    micros, days, week_end_dates = zip(*df.collect())
    assert list(map(clock.datetime_of, micros)) == timestamps
    assert days == pytest.approx(
        [(ts - clock.EPOCH) / timedelta(days=1) for ts in timestamps], rel=1e-15
    )
    assert week_end_dates == (date(2024, 3, 10), date(1970, 1, 4), date(9999, 1, 3))


def test_numeric_ids_are_formatted_as_integer_strings(spark):
    df = create_small_df(spark, zip([20030001.0, 7.9, -0.5, 1e19]), "number double")
    rows = df.select(values.to_integer_string(col("number"))).collect()
    assert [row[0] for row in rows] == ["20030001", "7", "0", "1" + "0" * 19]


def test_strips_only_leading_and_trailing_whitespace(spark):
    df = create_small_df(spark, zip(["\t  0a b　\n", " ", "​x"]), "text string")
    stripped = df.select(values.strip_whitespace(col("text"))).collect()
    assert [row[0] for row in stripped] == ["0a b", "", "​x"]


def test_array_literal_preserves_arbitrary_strings(spark):
    strings = ["", "007", 'it\'s "x"\\', "𝄞\n"]
    assert spark.range(1).select(array_literal(strings, "string")).first()[0] == strings


@settings(deadline=None, database=None)
@given(
    arrays(float, array_shapes(min_dims=2, max_dims=2), elements=st.integers(-2, 2)),
    st.integers(0, 8),
)
def test_top_k_indices_match_stable_sort(scores, k):
    assert (
        blocks.top_k_indices(scores, k).tolist()
        == np.argsort(-scores, kind="stable")[:, :k].tolist()
    )


@pytest.mark.parametrize(
    "width", [7, blocks.MAX_UNMERGED_CELLS], ids=["collected", "merged"]
)
def test_aggregate_matrix_sums_all_partitions_and_blocks(spark, width):
    shape = (3, width)

    def count_cells(acc, ids):
        np.add.at(acc, (ids.to_numpy() % 2 * 2, ids.to_numpy() % 7), 1)

    expected = np.zeros(shape)
    np.add.at(expected, (np.arange(9000) % 2 * 2, np.arange(9000) % 7), 1)
    assert np.array_equal(
        blocks.aggregate_matrix(spark.range(0, 9000, 1, 3), count_cells, shape),
        expected,
    )
    assert not blocks.aggregate_matrix(spark.range(0), count_cells, shape).any()


def test_locked_cached_property_is_computed_once_across_threads(spark):
    class SlowResource:
        @locked_cached_property
        def value(self):
            time.sleep(0.05)
            return object()

    resource = SlowResource()
    assert (
        len(set(map_concurrently(spark, range(6), lambda _: resource.value).values()))
        == 1
    )


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, [1, 0], lambda divisor: 1 / divisor)
