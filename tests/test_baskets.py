from __future__ import annotations

from pyspark.sql.functions import collect_list, sort_array

from cartrank.operators.affinity import MAX_BASKET_ITEMS, collect_baskets, baskets
from tests.builders import day, purchases
from tests.shop import capture_query_plan


def test_collect_baskets_matches_baskets_without_window_function(spark, capsys):
    sizes = (1, 2, MAX_BASKET_ITEMS, MAX_BASKET_ITEMS + 1, 300)
    cutoffs = {"t0": None, "t1": day(5), "t2": day(400)}
    rows = [
        (str(size), "c", str(item) if item else None, item)
        for size in sizes
        for item in range(size)
    ]
    purchases_df = purchases(spark, rows).repartition(3)

    def collect_sorted(df) -> list:
        return sorted(
            df.select("invoice_no", "cutoff_name", sort_array("stock_code")).collect()
        )

    expected = collect_sorted(
        baskets(purchases_df, cutoffs, collect_list("stock_code").alias("stock_code"))
    )
    baskets_df = collect_baskets(purchases_df, cutoffs, "stock_code")
    assert "Window" not in capture_query_plan(baskets_df, capsys)
    assert collect_sorted(baskets_df) == expected and len(expected) == 6
