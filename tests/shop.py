"""A small synthetic purchase dataset with best sellers, a long tail of items and one wholesale customer."""

from __future__ import annotations

from dataclasses import replace
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartrank.operators.windows import TimeSplit
from cartrank.plans.study import PurchaseStudy
from cartrank.settings import CandidatePolicy
from cartrank.sources.scratch import materialise
from tests.builders import FAST_SETTINGS, day, purchases


@cache
def shop(spark: SparkSession) -> PurchaseStudy:
    rng = np.random.default_rng(3)
    lines = [("x", "stray", "one-off", 1), ("y", "late", "novelty", 99)]
    for invoice in range(400):
        customer, num_lines = (
            ("wholesale", 90)
            if invoice % 40 == 0
            else (str(rng.integers(90)), rng.integers(1, 9))
        )
        lines += [
            (str(invoice), customer, str(int(200 * sample**2)), invoice / 4)
            for sample in rng.random(num_lines)
        ]
    settings = replace(FAST_SETTINGS, candidates=CandidatePolicy(size=60, minimum=1))
    return PurchaseStudy(
        materialise(purchases(spark, lines)),
        TimeSplit("invoice_date", day(70), day(85)),
        settings,
    )


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
