from __future__ import annotations

from collections import Counter, defaultdict

from cartrank.operators.footprints import build_customer_interactions
from tests.shop import capture_query_plan, shop


def test_aggregates_customer_interactions_with_size_based_partitioning(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr("cartrank.functions.blocks.LISTED_BYTES", 1)
    study = shop(spark)
    interactions_df = build_customer_interactions(
        study.log, study.split, study.candidates
    )
    assert "ENSURE_REQUIREMENTS" not in capture_query_plan(interactions_df, capsys)

    rows = interactions_df.collect()
    purchase_counts = defaultdict(Counter)
    assert sorted((row.customer_id,) for row in rows) == sorted(
        study.log.select("customer_id").distinct().collect()
    )
    for period in ("train", "validation", "test", "history"):
        for line in study.rows(period).collect():
            purchase_counts[period, line.customer_id][line.stock_code] += 1
        for row in rows:
            item_counts = purchase_counts[period, row.customer_id]
            expected = [
                (rank, item_counts[code])
                for rank, code in enumerate(study.candidates.codes, start=1)
                if code in item_counts
            ]
            assert (
                list(zip(row[f"{period}_ranks"], row[f"{period}_counts"], strict=True))
                == expected
            )
            assert row[f"{period}_items"] == len(item_counts)
    for row in rows:
        assert row.repeat_items == len(
            purchase_counts["test", row.customer_id]
            & purchase_counts["history", row.customer_id]
        )
