"""Point-in-time views of a purchase log as of several named, exclusive cutoffs.

Training needs features as of one cutoff and scoring as of another, and most purchases precede both. These
functions shuffle the log once for all cutoffs and return one row per cutoff and key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartrank.functions.clock import timestamp_literal, timestamp_sql

# Names must be plain identifiers. A cutoff of None, used for an empty log, matches no rows.
Cutoffs = Mapping[str, datetime | None]

CUSTOMER_KEY = ["cutoff_name", "customer_id"]
ITEM_KEY = ["cutoff_name", "stock_code"]
PAIR_KEY = [*CUSTOMER_KEY, "stock_code"]

# Metrics that support two-stage aggregation, each mapped to its aggregate function and source column.
_TOTALS = {
    "qty": ("sum", "quantity"),
    "spend": ("sum", "amount"),
    "last_purchase": ("max", "invoice_date"),
}


def _filter_before_last_cutoff(df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    return df.filter(
        F.col("invoice_date")
        < timestamp_literal(max(filter(None, cutoffs.values()), default=None))
    )


def cutoff_case_sql(expr_by_cutoff: Mapping[str, str]) -> str:
    """Build a SQL CASE expression that selects the expression for the row's ``cutoff_name``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in expr_by_cutoff.items()
    )
    return f"CASE cutoff_name {branches} END"


def explode_by_cutoff(df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Repeat each row for every cutoff after its ``invoice_date``, adding ``cutoff_name`` and ``cutoff``."""
    structs = ", ".join(
        f"struct('{name}', {timestamp_sql(cutoff)})" for name, cutoff in cutoffs.items()
    )
    exploded = _filter_before_last_cutoff(df, cutoffs).selectExpr(
        f"inline(array({structs})) AS (cutoff_name, cutoff)", "*"
    )
    return exploded.filter("invoice_date < cutoff")


def get_first_purchases(
    purchases: DataFrame, keys: Sequence[str], cutoffs: Cutoffs
) -> DataFrame:
    """Return the distinct ``keys`` before the last cutoff, each with its earliest ``invoice_date``."""
    return (
        _filter_before_last_cutoff(purchases, cutoffs)
        .groupBy(*keys)
        .agg(F.min("invoice_date").alias("invoice_date"))
    )


def aggregate_purchases(
    purchases: DataFrame, keys: Sequence[str], cutoffs: Cutoffs
) -> DataFrame:
    """Compute distinct ``invoices``, ``qty``, ``spend``, ``first_purchase`` and ``last_purchase`` per cutoff and key.

    Rows are aggregated by invoice and then by key, with a column per cutoff. Both stages use map-side aggregation, so
    hot keys do not skew the shuffle. Metrics that the caller does not select are pruned and never computed.
    """
    invoice_aggs = ["min(invoice_date) AS opened"]
    key_aggs = ["min(opened) AS invoice_date"]
    for name, cutoff in cutoffs.items():
        key_aggs.append(
            f"count_if(opened < {timestamp_sql(cutoff)}) AS invoices_{name}"
        )
        for metric, (agg_fn, col) in _TOTALS.items():
            invoice_aggs.append(
                f"{agg_fn}(if(invoice_date < {timestamp_sql(cutoff)}, {col}, NULL)) AS {metric}_{name}"
            )
            key_aggs.append(f"{agg_fn}({metric}_{name}) AS {metric}_{name}")
    invoices = (
        _filter_before_last_cutoff(purchases, cutoffs)
        .groupBy(*keys, "invoice_no")
        .agg(*map(F.expr, invoice_aggs))
    )
    totals = explode_by_cutoff(
        invoices.groupBy(*keys).agg(*map(F.expr, key_aggs)), cutoffs
    )

    def build_metric_expr(metric: str) -> str:
        return (
            cutoff_case_sql({name: f"{metric}_{name}" for name in cutoffs})
            + f" AS {metric}"
        )

    metric_exprs = map(build_metric_expr, ("invoices", *_TOTALS))
    return totals.selectExpr(
        "cutoff_name", "cutoff", *keys, "invoice_date AS first_purchase", *metric_exprs
    )
