from __future__ import annotations

from collections import Counter
from itertools import chain

from cartrank.plans.comparison import compute_item_demand
from tests.builders import item_sets
from tests.shop import shop


def test_item_demand_reuses_materialized_pairs_and_covers_all_items(spark):
    study = shop(spark)
    history, test = (
        Counter(chain(*item_sets(study, window).values()))
        for window in ("history", "test")
    )
    demand_df = compute_item_demand(study)
    assert sorted(demand_df.collect()) == sorted(
        (item, history[item], test[item]) for item in history | test
    )
    assert set(study.feature_tables.pairs.inputFiles()) <= set(demand_df.inputFiles())
