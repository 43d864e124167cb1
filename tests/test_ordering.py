from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    input_file_name,
    spark_partition_id,
    when,
)

from cartrank.functions.frames import create_small_df
from cartrank.operators.ordering import OrderStatistics, with_running_totals
from cartrank.operators.skew import HotKeys, salted_lookup
from cartrank.operators.windows import TimeSplit, summarize_windows
from tests.builders import day, purchases
from tests.compare import assert_same_rows

ANY_LONG = st.integers(-(2**63), 2**63 - 1)


def _build_sorted_values(spark, values):
    return OrderStatistics(create_small_df(spark, zip(values), "n bigint"), col("n"))


@settings(deadline=None, max_examples=12, database=None, derandomize=True)
@given(
    st.lists(
        ANY_LONG | st.integers(2**60, 2**60 + 40) | st.integers(-3, 3),
        min_size=1,
        max_size=30,
    )
)
def test_order_statistics_match_sorted_values(spark, values):
    assert _build_sorted_values(spark, values).at(range(len(values))) == dict(
        enumerate(sorted(values))
    )


def test_order_statistics_handle_skewed_and_duplicate_values(spark):
    rng = random.Random(1)
    values = [2**50 + int(rng.random() ** 8 * 2**35) for _ in range(4000)] + [
        2**50 + 77
    ] * 2000
    positions = [0, 1, 500, 2500, 4200, 5999]
    assert _build_sorted_values(spark, values).at(positions) == {
        pos: sorted(values)[pos] for pos in positions
    }


def test_quantiles_interpolate_exactly(spark):
    assert _build_sorted_values(spark, [10, 0, 3]).quantiles([0, 0.7, 1]) == [
        0,
        Fraction(29, 5),
        10,
    ]
    assert _build_sorted_values(spark, []).quantiles([0.5]) == [None]


def test_row_at_cutoff_belongs_to_later_window(spark):
    purchases_df = purchases(spark, [(str(i), "ann", "mug", i) for i in range(21)])
    split = TimeSplit.of_timestamps(purchases_df, "invoice_date", (0.70, 0.85))
    assert (split.t1, split.t2) == (day(14), day(17))
    sizes = dict(
        summarize_windows(purchases_df, split)
        .select("split_name", "purchases")
        .collect()
    )
    assert sizes == {"train": 14, "validation": 3, "test": 4}


@pytest.mark.parametrize("wanted", [None, "id % 1000 = 3"])
def test_running_totals_accumulate_across_partitions_and_batches(
    spark, uncoalesced, wanted
):
    ids = range(19_999, -1, -1)
    expected = dict(zip(ids, accumulate(i % 5 for i in ids)))
    amounts = {"sum": col("id") % 5}
    totals_df = with_running_totals(
        spark.range(20_000), [desc("id")], amounts, expr(wanted) if wanted else None
    )
    assert dict(totals_df.collect()) == {
        key: value for key, value in expected.items() if not wanted or key % 1000 == 3
    }


def test_salted_lookup_distributes_hot_key_and_preserves_rows(spark, uncoalesced):
    skewed_df = spark.range(900).withColumn(
        "key", when(col("id") < 600, 0).otherwise(col("id"))
    )
    joined_df = salted_lookup(
        skewed_df,
        "key",
        "id",
        lambda keys_df: keys_df.withColumn("twice", col("key") * 2),
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(900))
    assert all(row.twice == 2 * row.key for row in rows)
    assert len({row.task for row in rows if row.key == 0}) >= 4


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_matches_regular_join(spark, uncoalesced, how):
    skewed_df = spark.range(0, 3000, 1, 8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = (
        spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value").hint("merge")
    )
    joined_df = HotKeys.find(skewed_df, "key").join(skewed_df, lookup_df, how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    max_partition_rows = max(
        Counter(joined_df.select(spark_partition_id()).collect()).values()
    )
    assert max_partition_rows < 1000


def test_sorted_write_splits_hot_key_across_files(spark, run, uncoalesced):
    skewed_df = spark.range(9000).select(
        when(col("id") % 2 == 0, 7).otherwise(col("id")).alias("time")
    )
    written_df = run.write_table("ordered", skewed_df, order_by="time")
    assert (
        written_df.filter("time = 7").select(input_file_name()).distinct().count() >= 3
    )
