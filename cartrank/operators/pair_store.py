"""A persisted pair feature table, refreshed incrementally by merging in new purchases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    countDistinct,
    lit,
    when,
    xxhash64,
)

from cartrank.functions.clock import timestamp_literal
from cartrank.functions.frames import create_small_df
from cartrank.operators.features import pair_recency_columns
from cartrank.sources.change_log import ChangeLog
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise

# This many 8-byte hashes take about 100 MB in a hash table.
MAX_BROADCAST_INVOICES = 2_000_000

_PAIR_KEY = ["customer_id", "stock_code"]
_LINE_KEY = [*_PAIR_KEY, "invoice_no"]
_SUM_COLUMNS = ("pair_purchases", "pair_qty", "pair_spend")
_STORE_SCHEMA = (
    "customer_id string, stock_code string, pair_purchases bigint, pair_qty bigint, pair_spend double, "
    "last_purchase timestamp_ntz, change_kind string"
)


def _aggregate_pair_totals(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(_PAIR_KEY).agg(
        countDistinct("invoice_no").alias("pair_purchases"),
        F.sum("quantity").alias("pair_qty"),
        F.sum("amount").alias("pair_spend"),
        F.max("invoice_date").alias("last_purchase"),
    )


def _find_overlapping_lines(new_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct line keys that appear on both sides of a cutoff.

    The history is scanned once. If the new invoices are few enough to broadcast, a semi join filters that scan so
    only matching historical lines are shuffled.
    """
    invoices = materialise(
        new_lines.select(xxhash64("invoice_no").alias("invoice")).distinct()
    )
    if invoices.count() <= MAX_BROADCAST_INVOICES:
        history = history.join(
            broadcast(invoices), xxhash64("invoice_no") == col("invoice"), "left_semi"
        )
    return new_lines.join(history, _LINE_KEY, "left_semi")


def _merge_pair_totals(
    stored_totals: DataFrame, new_totals: DataFrame, overlap: DataFrame
) -> DataFrame:
    combined = (
        stored_totals.withColumn("is_stored", lit(True))
        .unionByName(
            new_totals.withColumn("is_stored", lit(False)), allowMissingColumns=True
        )
        .unionByName(
            overlap.select(*_PAIR_KEY, lit(-1).alias("pair_purchases")),
            allowMissingColumns=True,
        )
    )
    change_kind = (
        when(bool_and("is_stored"), "aged")
        .when(bool_or("is_stored"), "updated")
        .otherwise("inserted")
    )
    return combined.groupBy(_PAIR_KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("last_purchase").alias("last_purchase"),
        change_kind.alias("change_kind"),
    )


class PairFeatureStore:
    """Running totals per customer and item, with a record of the committed cutoffs.

    The store also tracks each pair's invoices, so an invoice with lines on both sides of a cutoff is counted once.
    Writes of the totals alternate between two directories, and a refresh commits when its cutoff is recorded.
    A refresh that fails before then leaves the table unchanged and is safe to retry.
    """

    def __init__(self, run: RunFolder, name: str = "pair_features") -> None:
        self._run = run
        self._name = name
        line_schema = ", ".join(f"{column} string" for column in _LINE_KEY)
        self._lines = ChangeLog(
            run.spark, run.path("tables", name, "lines"), line_schema
        )

    def cutoffs(self) -> list[datetime]:
        """Return the cutoff of every committed refresh, oldest first."""
        committed = []
        while record := self._run.find_document(self._record(len(committed))):
            committed.append(datetime.fromisoformat(record["cutoff"]))
        return committed

    def advance(self, purchases: DataFrame, cutoff: datetime | None) -> None:
        """Merge purchases from the last committed cutoff up to ``cutoff``. No-op if ``cutoff`` is not newer."""
        committed = self.cutoffs()
        if cutoff is None or (committed and cutoff <= committed[-1]):
            return
        version = len(committed)
        invoice_date = col("invoice_date")
        new_purchases = purchases.filter(invoice_date < timestamp_literal(cutoff))
        if committed:
            new_purchases = new_purchases.filter(
                invoice_date >= timestamp_literal(committed[-1])
            )
        self._lines.write(version, new_purchases.select(_LINE_KEY).distinct())
        if committed:
            overlap = _find_overlapping_lines(
                self._lines.read_last_changes(version + 1),
                self._lines.read(before=version),
            )
            totals = _merge_pair_totals(
                self._totals(version - 1),
                _aggregate_pair_totals(new_purchases),
                overlap,
            )
        else:
            totals = _aggregate_pair_totals(new_purchases).withColumn(
                "change_kind", lit("aged")
            )
        self._run.write_table(self._table(version), totals)
        self._run.write_document(
            self._record(version), {"cutoff": cutoff, "table": self._table(version)}
        )

    def read(self) -> DataFrame:
        """Return features as of the last cutoff, with each pair marked 'inserted', 'updated' or 'aged' by that refresh.

        After the initial load, all pairs are marked 'aged' until the first incremental refresh.
        """
        committed = self.cutoffs()
        recency = pair_recency_columns(
            timestamp_literal(committed[-1] if committed else None)
        )
        return (
            self._totals(len(committed) - 1)
            .withColumns(recency)
            .select(*_PAIR_KEY, *_SUM_COLUMNS, *recency, "change_kind")
        )

    def _record(self, version: int) -> str:
        return f"{self._name}_cutoffs/{version}"

    def _table(self, version: int) -> str:
        return f"{self._name}/totals-{version % 2}"

    def _totals(self, version: int) -> DataFrame:
        if version < 0:
            return create_small_df(self._run.spark, [], _STORE_SCHEMA)
        return self._run.read_table(self._table(version))
