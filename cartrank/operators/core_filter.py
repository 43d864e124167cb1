"""K-core filtering of a purchase log to the customers and items that meet minimum activity thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, countDistinct, lit

from cartrank.functions.concurrency import run_concurrently
from cartrank.operators.skew import HotKeys
from cartrank.sources.scratch import materialise


class _BipartiteSide:
    """One side of the customer-item graph, with its activity threshold and the keys dropped so far."""

    def __init__(
        self, lines: DataFrame, key_col: str, activity: Column, minimum: int
    ) -> None:
        self._keys = HotKeys.find(lines, key_col)
        self._falls_short = activity < minimum
        self._dropped: DataFrame | None = None

    def remaining(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._dropped is None
            else self._keys.join(rows, self._dropped, "left_anti")
        )

    def peel(self, lines: DataFrame, other: _BipartiteSide) -> bool:
        """Drop keys below the threshold, ignoring lines dropped by ``other``. Return whether any keys were dropped.

        After the first pass, only keys that share a line with the other side's latest dropped keys are recounted.
        """
        key_col, rows = self._keys.column, lines
        if self._dropped is not None:
            affected_keys = (
                other._keys.join(lines, other._dropped.filter("is_latest"), "left_semi")
                .select(key_col)
                .distinct()
            )
            rows = self._keys.join(
                lines, materialise(self.remaining(affected_keys)), "left_semi"
            )
        flagged = (
            other.remaining(rows)
            .groupBy(key_col)
            .agg(self._falls_short.alias("is_latest"))
        )
        dropped = flagged.filter("is_latest")
        if self._dropped is not None:
            dropped = dropped.union(self._dropped.withColumn("is_latest", lit(False)))
        self._dropped = materialise(dropped)
        return not self._dropped.filter("is_latest").isEmpty()


def filter_k_core(
    purchases: DataFrame, min_invoices: int, min_buyers: int
) -> DataFrame:
    """Return the customer-item pairs of the largest subset in which all customers and items meet their thresholds.

    Dropping an item can disqualify a customer and vice versa, so the two sides are pruned alternately until
    convergence. The log is scanned once and aggregated to distinct lines. Each pass materialises only key lists,
    which truncates the lineage and preserves progress if an executor is lost.
    """
    pair_key = ["customer_id", "stock_code"]
    lines = materialise(
        purchases.groupBy(*pair_key, "invoice_no").agg(count("*").alias("purchases"))
    )
    customers, items = run_concurrently(
        purchases.sparkSession,
        lambda: _BipartiteSide(
            lines, "customer_id", countDistinct("invoice_no"), min_invoices
        ),
        lambda: _BipartiteSide(
            lines, "stock_code", countDistinct("customer_id"), min_buyers
        ),
    )
    customers.peel(lines, items)
    while items.peel(lines, customers) and customers.peel(lines, items):
        pass
    pairs = lines.groupBy(pair_key).agg(
        F.sum("purchases").alias("purchases"), count("invoice_no").alias("invoices")
    )
    return items.remaining(customers.remaining(pairs)).select(pairs.columns)
