"""The 29 point-in-time features of a customer-item pair, computed from purchases strictly before a cutoff."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, desc, expr, lit, row_number, struct

from cartrank.functions.clock import days_between, timestamp_sql
from cartrank.functions.concurrency import map_concurrently, run_concurrently
from cartrank.operators.affinity import invoice_items
from cartrank.operators.as_of import (
    CUSTOMER_KEY,
    ITEM_KEY,
    PAIR_KEY,
    Cutoffs,
    explode_by_cutoff,
    cutoff_case_sql,
    get_first_purchases,
    aggregate_purchases,
)
from cartrank.operators.links import compute_max_affinities
from cartrank.operators.skew import HotKeys, repartition_groups
from cartrank.sources.scratch import materialise

# Feature columns by group, in model input order.
FEATURE_GROUPS = {
    "customer_rfm": (
        "cust_txns",
        "cust_items",
        "cust_qty",
        "cust_spend",
        "cust_recency_days",
        "cust_active_span_days",
        "cust_avg_basket_size",
        "cust_avg_item_price",
    ),
    "item_popularity": (
        "item_txns",
        "item_buyers",
        "item_qty",
        "item_spend",
        "item_avg_price",
        "item_recency_days",
        "item_active_span_days",
        "item_repeat_rate",
        "item_popularity_rank",
    ),
    "pair_history": (
        "pair_purchases",
        "pair_qty",
        "pair_spend",
        "pair_days_since_last",
        "pair_repeat_indicator",
        "pair_has_prior_purchase",
        "pair_spend_share",
        "pair_qty_share",
        "pair_co_purchase_affinity",
    ),
    "context": ("context_day_of_week", "context_month", "context_quarter"),
}
GROUP_OF = {
    feature: group for group, features in FEATURE_GROUPS.items() for feature in features
}
FEATURES = tuple(GROUP_OF)

# Features default to 0 when there is no purchase history, except for pair recency.
FEATURE_DEFAULTS = dict.fromkeys(FEATURES, 0.0) | {"pair_days_since_last": 999.0}
# Lower bound on the denominator of share features.
MIN_SHARE = 1e-5
# A pair aggregation task holds four hash tables, each with an entry for nearly every input row.
_PAIR_SIZE_FACTOR = 4

BASE_PAIR_FEATURES = FEATURE_GROUPS["pair_history"][:6]
# The base pair features from which the others are derived.
PAIR_TOTALS = BASE_PAIR_FEATURES[:4]

# SQL expressions over a joined row whose ``pair`` struct holds the ``PAIR_TOTALS``.
PAIR_FEATURE_EXPRS = {name: f"pair.{name}" for name in PAIR_TOTALS} | {
    "pair_repeat_indicator": "int(pair.pair_purchases > 1)",
    "pair_has_prior_purchase": "int(pair.pair_purchases > 0)",
    "pair_spend_share": f"pair.pair_spend / greatest(cust_spend, {MIN_SHARE}D)",
    "pair_qty_share": f"pair.pair_qty / greatest(cust_qty, {MIN_SHARE}D)",
}
_FEATURE_EXPRS = PAIR_FEATURE_EXPRS | {
    "context_day_of_week": "weekday(cutoff)",
    "context_month": "month(cutoff)",
    "context_quarter": "quarter(cutoff)",
}


def feature_exprs_with_defaults(names: Iterable[str]) -> list[str]:
    """Return SQL expressions for the named features as doubles, replacing nulls (no history) with defaults."""
    return [
        f"coalesce(double({_FEATURE_EXPRS.get(name, name)}), {FEATURE_DEFAULTS[name]}D) AS {name}"
        for name in names
    ]


def _recency_columns(prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_recency_days": days_between(col("last_purchase"), col("cutoff")),
        f"{prefix}_active_span_days": days_between(
            col("first_purchase"), col("last_purchase")
        ),
    }


def pair_recency_columns(cutoff: Column) -> dict[str, Column]:
    """Return the pair feature columns derived from ``pair_purchases`` and the ``last_purchase`` timestamp."""
    return {
        "pair_days_since_last": days_between(col("last_purchase"), cutoff),
        "pair_repeat_indicator": expr("int(pair_purchases > 1)"),
    }


def pair_features(
    purchases: DataFrame, cutoffs: Cutoffs, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute invoice count, quantity, spend and recency per cutoff, customer and purchased item.

    ``partition_cols`` lists additional columns that ``purchases`` is partitioned by; they must be constant per pair.
    """
    totals = aggregate_purchases(
        purchases, ["customer_id", "stock_code", *partition_cols], cutoffs
    ).withColumnsRenamed(
        {"invoices": "pair_purchases", "qty": "pair_qty", "spend": "pair_spend"}
    )
    derived = {**pair_recency_columns(col("cutoff")), "pair_has_prior_purchase": lit(1)}
    return totals.withColumns(derived).selectExpr(*PAIR_KEY, *BASE_PAIR_FEATURES)


def _aggregate_pair_features(purchases: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute ``pair_features``. Few rows share a pair, so shuffle raw rows once instead of wider aggregates twice."""
    return pair_features(
        repartition_groups(purchases, "customer_id", "stock_code", _PAIR_SIZE_FACTOR),
        cutoffs,
        ["part"],
    )


def aggregate_customer_activity(purchases: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute all customer features except the distinct item count, per cutoff and customer."""
    totals = aggregate_purchases(purchases, ["customer_id"], cutoffs).withColumns(
        _recency_columns("cust")
    )
    return totals.selectExpr(
        *CUSTOMER_KEY,
        "invoices AS cust_txns",
        "qty AS cust_qty",
        "spend AS cust_spend",
        "cust_recency_days",
        "cust_active_span_days",
        "qty / invoices AS cust_avg_basket_size",
        "spend / qty AS cust_avg_item_price",
    )


def compute_customer_features(purchases: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features per cutoff and customer."""
    pairs = explode_by_cutoff(
        get_first_purchases(purchases, ["customer_id", "stock_code"], cutoffs), cutoffs
    )
    return _with_distinct_item_count(
        aggregate_customer_activity(purchases, cutoffs), pairs
    )


def _with_distinct_item_count(
    activity: DataFrame, pairs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    item_counts = pairs.groupBy(CUSTOMER_KEY).agg(
        count("*").alias("cust_items"), *extra_aggs
    )
    output_cols = dict.fromkeys(
        [*CUSTOMER_KEY, *FEATURE_GROUPS["customer_rfm"], *item_counts.columns]
    )
    return activity.join(item_counts, CUSTOMER_KEY).selectExpr(*output_cols)


def item_totals(purchases: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Compute the purchase count (``rows``) and the features that need no distinct count, per cutoff and item."""
    agg_exprs = (
        "count(*) AS rows",
        "sum(quantity) AS item_qty",
        "sum(amount) AS item_spend",
        "avg(unit_price) AS item_avg_price",
        "min(invoice_date) AS first_purchase",
        "max(invoice_date) AS last_purchase",
    )
    totals = (
        explode_by_cutoff(purchases, cutoffs)
        .groupBy(*ITEM_KEY, "cutoff")
        .agg(*map(expr, agg_exprs))
    )
    return totals.withColumns(_recency_columns("item"))


@dataclass(frozen=True)
class FeatureTables:
    """The three aggregate tables of a purchase log used to derive all features at every cutoff."""

    purchases: DataFrame
    cutoffs: Cutoffs
    pairs: DataFrame
    invoice_items: DataFrame
    item_totals: DataFrame

    @classmethod
    def of(
        cls, purchases: DataFrame, cutoffs: Cutoffs, store: bool = True
    ) -> FeatureTables:
        """Build the aggregate tables. ``store`` materialises them; disable it only if each is read just once."""

        def build_table(
            aggregate_fn: Callable[[DataFrame, Cutoffs], DataFrame],
        ) -> DataFrame:
            df = aggregate_fn(purchases, cutoffs)
            return materialise(df) if store else df

        tables = map_concurrently(
            purchases.sparkSession,
            (_aggregate_pair_features, invoice_items, item_totals),
            build_table,
        )
        return cls(purchases, cutoffs, *tables.values())

    def customers(self, *extra_aggs: Column) -> DataFrame:
        """Return the ``compute_customer_features`` columns plus any per-customer ``extra_aggs`` over ``pairs``."""
        return _with_distinct_item_count(
            aggregate_customer_activity(self.purchases, self.cutoffs),
            self.pairs,
            *extra_aggs,
        )

    def items(self) -> DataFrame:
        """Compute demand, price, repeat rate and dense popularity rank per cutoff and item."""
        invoices = (
            explode_by_cutoff(self.invoice_items, self.cutoffs)
            .groupBy(ITEM_KEY)
            .agg(count("*").alias("item_txns"))
        )
        buyers = self.pairs.groupBy(ITEM_KEY).agg(
            count("*").alias("item_buyers"),
            avg("pair_repeat_indicator").alias("item_repeat_rate"),
        )
        items = materialise(
            self.item_totals.join(invoices, ITEM_KEY).join(buyers, ITEM_KEY)
        )
        # Rank only the distinct counts to keep the window small. Counts that sum to n have fewer than
        # sqrt(2n) distinct values: 1.5 million for a trillion purchases.
        rank = (
            row_number()
            .over(Window.partitionBy("cutoff_name").orderBy(desc("item_txns")))
            .cast("bigint")
        )
        ranks = (
            items.select("cutoff_name", "item_txns")
            .distinct()
            .withColumn("item_popularity_rank", rank)
        )
        ranked = items.join(ranks, ["cutoff_name", "item_txns"])
        return ranked.selectExpr(*ITEM_KEY, *FEATURE_GROUPS["item_popularity"])

    def with_cutoff(self, df: DataFrame) -> DataFrame:
        """Add the ``cutoff`` timestamp for each row's ``cutoff_name``."""
        timestamp_exprs = {
            name: timestamp_sql(timestamp) for name, timestamp in self.cutoffs.items()
        }
        return df.withColumn("cutoff", expr(cutoff_case_sql(timestamp_exprs)))

    def attach(self, df: DataFrame) -> DataFrame:
        """Join all features on ``cutoff_name``, ``customer_id`` and ``stock_code``. Items need not be candidates."""
        items, affinities, hot_customers, hot_items = run_concurrently(
            df.sparkSession,
            self.items,
            lambda: compute_max_affinities(
                df, self.pairs, self.invoice_items, self.item_totals, self.cutoffs
            ),
            lambda: HotKeys.find(df, "customer_id"),
            lambda: HotKeys.find(df, "stock_code"),
        )
        pair_totals = self.pairs.select(*PAIR_KEY, struct(*PAIR_TOTALS).alias("pair"))
        # Run the joins that widen every row last to minimise shuffle size.
        joined = df.join(pair_totals, PAIR_KEY, "left").join(
            affinities, PAIR_KEY, "left"
        )
        joined = hot_customers.join(joined, self.customers(), "left", on=CUSTOMER_KEY)
        joined = hot_items.join(joined, items, "left", on=ITEM_KEY)
        return self.with_cutoff(joined).selectExpr(
            *df.columns, *feature_exprs_with_defaults(FEATURES)
        )
