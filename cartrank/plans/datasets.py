"""Definitions of the four datasets: their source tables, cleaning rules and column mappings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartrank.functions.clock import to_micros
from cartrank.functions.concurrency import map_concurrently
from cartrank.operators import cleaning
from cartrank.settings import DATASET_IDS
from cartrank.sources import tables
from cartrank.sources.scratch import materialise
from cartrank.sources.tables import SourceTable


@dataclass(frozen=True)
class Dataset:
    """A dataset of user-item interactions over time.

    The raw rows are the union of ``parts``. ``clean`` takes them, followed by any ``lookups``, and ``outcome``
    identifies the cleaning rule a raw row fails. ``sequence`` is set when ``time`` is a per-user counter rather
    than a timestamp, and names the column that gives the global ordering.
    """

    title: str
    table: str
    parts: tuple[SourceTable, ...]
    cancellation_policy: str
    missing_id_policy: str
    clean: Callable[..., DataFrame]
    outcome: Callable[[], Column]
    user: str
    item: str
    time: str
    sequence: str | None = None
    lookups: tuple[SourceTable, ...] = ()
    stack: Callable[..., DataFrame] = lambda df: df

    @property
    def has_clock(self) -> bool:
        return self.sequence is None

    @property
    def sources(self) -> tuple[SourceTable, ...]:
        return self.parts + self.lookups

    def raw_paths(self, spark: SparkSession, data_dir: str) -> list[str]:
        return [source.path(spark, data_dir) for source in self.sources]

    def raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read and union ``parts``, returning typed but uncleaned rows."""
        return self.stack(*(part.read(spark, data_dir) for part in self.parts))

    def cleaned(
        self, spark: SparkSession, data_dir: str, raw_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the cleaned rows, reusing ``raw_df`` if provided."""
        raw_df = self.raw(spark, data_dir) if raw_df is None else raw_df
        return self.clean(
            raw_df, *(lookup.read(spark, data_dir) for lookup in self.lookups)
        )

    def interactions(self, cleaned_df: DataFrame) -> DataFrame:
        """Project to the common schema: string ``customer_id`` and ``stock_code``, integer ``time_value``."""
        time_value = (
            to_micros(col(self.time))
            if self.has_clock
            else col(self.time).cast("bigint")
        )
        return cleaned_df.select(
            col(self.user).cast("string").alias("customer_id"),
            col(self.item).cast("string").alias("stock_code"),
            time_value.alias("time_value"),
            (time_value if self.has_clock else col(self.sequence)).alias("sequence"),
        )


_INVOICE_RULES = {
    "cancellation_policy": "Lines whose invoice number begins with a capital C are dropped.",
    "missing_id_policy": "Lines without a customer are dropped.",
    "clean": cleaning.clean_invoice_lines,
    "outcome": cleaning.invoice_outcome,
    "user": "customer_id",
    "item": "stock_code",
    "time": "invoice_date",
}
INVOICES = Dataset(
    "Gift shop invoices", "purchases", (tables.INVOICE_LINES,), **_INVOICE_RULES
)
WEB_EVENTS = Dataset(
    "Web shop events",
    "visitor_events",
    (tables.VISITOR_EVENTS,),
    cancellation_policy="The log has no cancellations; events of every type are kept.",
    missing_id_policy="Events without a visitor or without an item are dropped.",
    clean=cleaning.clean_visitor_events,
    outcome=cleaning.event_outcome,
    user="visitorid",
    item="itemid",
    time="event_time",
)
GROCERY = Dataset(
    "Grocery orders",
    "grocery_lines",
    (tables.GROCERY_ORDER_LINES,),
    cancellation_policy="The orders have no cancellations; no line is dropped as one.",
    missing_id_policy="Lines of unknown orders have no shopper and are dropped.",
    lookups=(tables.GROCERY_ORDERS,),
    clean=cleaning.attach_grocery_orders,
    outcome=lambda: lit("kept"),
    user="user_id",
    item="product_id",
    time="order_number",
    sequence="order_id",
)
LEDGER = Dataset(
    "Two-year ledger",
    "ledger_purchases",
    (tables.LEDGER_YEAR_ONE, tables.LEDGER_YEAR_TWO),
    stack=cleaning.combine_ledger_sheets,
    **_INVOICE_RULES,
)
DATASETS = dict(zip(DATASET_IDS, (INVOICES, WEB_EVENTS, GROCERY, LEDGER), strict=True))


def read_interactions(
    spark: SparkSession,
    data_dir: str,
    dataset_ids: Sequence[str] = DATASET_IDS,
    single_pass: bool = False,
) -> dict[str, DataFrame]:
    """Read the given datasets from their raw tables into the common interaction schema.

    Datasets that need a lookup join are materialised so that the join runs only once, unless ``single_pass`` is set.
    """

    def read_dataset(dataset_id: str) -> DataFrame:
        dataset = DATASETS[dataset_id]
        interactions_df = dataset.interactions(dataset.cleaned(spark, data_dir))
        return (
            materialise(interactions_df)
            if dataset.lookups and not single_pass
            else interactions_df
        )

    return map_concurrently(spark, dataset_ids, read_dataset)
