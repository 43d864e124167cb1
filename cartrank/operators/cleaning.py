"""Convert raw invoice lines, web events and grocery orders into clean interaction logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from cartrank.functions.clock import from_millis
from cartrank.functions.values import is_finite, strip_whitespace, to_integer_string
from cartrank.operators.skew import HotKeys

CANCELLATION_PREFIX = "C"
OUTCOMES = ("missing_id", "cancelled", "bad_qty_price", "kept")
PURCHASE_COLUMNS = (
    "invoice_no string, stock_code string, description string, quantity bigint, invoice_date timestamp_ntz, "
    "unit_price double, customer_id string, amount double"
)
_LEDGER_COLUMN_MAPPING = {
    "invoice": "invoice_no",
    "price": "unit_price",
    "customer_no": "customer_id",
}


def _invoice_rules() -> dict[str, Column]:
    """Return the invoice line validation rules in evaluation order, keyed by failure outcome."""
    price = col("unit_price")
    return {
        "missing_id": is_finite(col("customer_id")),
        "cancelled": ~col("invoice_no").startswith(CANCELLATION_PREFIX),
        "bad_qty_price": (col("quantity") > 0) & is_finite(price) & (price >= 0),
    }


def invoice_outcome() -> Column:
    """Return the outcome of the first rule a raw invoice line fails, or 'kept' if the line is valid."""
    failures = [
        when(~rule.eqNullSafe(True), outcome)
        for outcome, rule in _invoice_rules().items()
    ]
    return coalesce(*failures, lit("kept"))


def outcome_counts(outcome: Column) -> list[Column]:
    """Return aggregate expressions that count the rows for each outcome."""
    return [count_if(outcome == name).alias(name) for name in OUTCOMES]


def clean_invoice_lines(lines: DataFrame) -> DataFrame:
    """Filter raw lines to valid purchases, cast customer IDs to strings, trim stock codes and add ``amount``.

    Duplicate lines are kept and other columns pass through. Supports both batch and streaming DataFrames.
    """
    purchases = reduce(DataFrame.where, _invoice_rules().values(), lines).withColumns(
        {
            "stock_code": strip_whitespace(col("stock_code")),
            "customer_id": to_integer_string(col("customer_id")),
        }
    )
    columns = list(lines.columns)
    columns.insert(
        columns.index("customer_id") + 1,
        (col("quantity") * col("unit_price")).alias("amount"),
    )
    return purchases.select(columns)


def combine_ledger_sheets(*sheets: DataFrame) -> DataFrame:
    """Union sheets with different schemas, renaming their columns to match the invoice line schema."""
    renamed = (sheet.withColumnsRenamed(_LEDGER_COLUMN_MAPPING) for sheet in sheets)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), renamed
    )


def _is_attributed_event() -> Column:
    return col("visitorid").isNotNull() & col("itemid").isNotNull()


def event_outcome() -> Column:
    return when(_is_attributed_event(), "kept").otherwise("missing_id")


def clean_visitor_events(events: DataFrame) -> DataFrame:
    """Keep events of any type that have both a visitor ID and an item ID."""
    event_time = from_millis(col("timestamp_ms")).alias("event_time")
    return events.filter(_is_attributed_event()).select(
        event_time, "visitorid", "event_type", "itemid", "transactionid"
    )


def attach_grocery_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join lines to orders to add the customer and order sequence, dropping unmatched lines."""
    return HotKeys.find(lines, "order_id").join(lines, orders)
