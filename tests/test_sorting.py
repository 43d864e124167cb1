from __future__ import annotations

import pytest

from cartrank.functions import frames, sorting
from cartrank.sources.scratch import materialise


@pytest.mark.parametrize(
    "key",
    ["nullif(id * 7 % 50, 3)", "nullif(char(60 + id % 150), 'A')", "id * 7 % 50 / 2"],
)
def test_sort_is_stable_with_nulls_first(spark, key):
    df = spark.range(0, 3000, 1, 3).selectExpr(
        f"{key} AS key", "id", "array(struct(nullif(id, 1), x'00')) AS nested"
    )
    assert sorting.stable_sort(df, "key").collect() == df.orderBy("key", "id").collect()
    assert sorting.stable_sort(df.filter("id < 0"), "key").collect() == []


def test_sort_task_count_scales_with_table_size(spark, run, monkeypatch):
    df = materialise(spark.range(10_000).selectExpr("xxhash64(id) AS time"))
    monkeypatch.setattr(frames, "HEAVY_TASK_BYTES", 25_000)
    result_df = run.write_table("ordered", df, order_by="time")
    assert len(result_df.inputFiles()) > 20 and result_df.count() == 10_000
