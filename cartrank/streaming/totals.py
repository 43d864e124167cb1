"""Streaming jobs that maintain exact running totals per customer, week and item.

Late-arriving rows must always be counted, so no job sets a watermark. State is keyed by individual invoice, item
or customer rather than stored as sets, so it stays distributed even when the data is skewed towards one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cartrank.functions.clock import week_ending
from cartrank.operators.cleaning import clean_invoice_lines, clean_visitor_events
from cartrank.operators.ordering import top_n_rows
from cartrank.settings import DEFAULTS, Settings
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.tables import INVOICE_LINES, VISITOR_EVENTS
from cartrank.streaming.base import StreamJob, deduplicate_stream, stream_table


def _with_first_seen_markers(
    df: DataFrame, group_key: str, *distinct_cols: str
) -> DataFrame:
    """Append a marker row for the first occurrence of each value of ``distinct_cols`` per ``group_key``.

    Structured Streaming does not support exact distinct counts, so these markers are counted instead.
    """
    markers = deduplicate_stream(
        df.unpivot(group_key, list(distinct_cols), "first_of", "value")
    ).drop("value")
    return df.drop(*distinct_cols).unionByName(markers, allowMissingColumns=True)


def _running_distinct_count(column: str) -> Column:
    return count_if(col("first_of") == column)


class _RunningTotals(StreamJob):
    """An aggregation whose changed rows are upserted after each batch. The first column is the key."""

    output_mode = "update"
    columns: str

    def __init__(self, run: RunFolder) -> None:
        super().__init__(run)
        self._totals = self.change_log(
            "totals", self.columns, key=(self.columns.split()[0],)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.write(batch_id, batch_df)

    def table(self) -> DataFrame:
        return self._totals.read()


class CustomerTotals(_RunningTotals):
    """Tracks each customer's distinct invoice and item counts, quantity, spend and first and last purchase times."""

    name = "customer_totals"
    columns = (
        "customer_id string, cust_txns bigint, cust_items bigint, cust_qty bigint, cust_spend double, "
        "first_purchase timestamp_ntz, last_purchase timestamp_ntz"
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        marked_df = _with_first_seen_markers(
            clean_invoice_lines(stream_df), "customer_id", "invoice_no", "stock_code"
        )
        return marked_df.groupBy("customer_id").agg(
            _running_distinct_count("invoice_no").alias("cust_txns"),
            _running_distinct_count("stock_code").alias("cust_items"),
            F.sum("quantity").alias("cust_qty"),
            F.sum("amount").alias("cust_spend"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )


class WeeklyVolume(_RunningTotals):
    """Counts distinct invoices and purchase lines per week, by event time."""

    name = "weekly_volume"
    columns = "week_ending date, invoices bigint, purchases bigint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        purchases = clean_invoice_lines(stream_df).withColumn(
            "week_ending", week_ending(col("invoice_date"))
        )
        by_week = _with_first_seen_markers(
            purchases, "week_ending", "invoice_no"
        ).groupBy("week_ending")
        return by_week.agg(
            _running_distinct_count("invoice_no").alias("invoices"),
            count("invoice_date").alias("purchases"),
        )


class LiveCandidates(StreamJob):
    """Publishes the top N items by web event count after each batch.

    Counts for all items are kept in streaming state. Since counts only increase, the new top N can be computed
    from the previous top N and the items updated in the batch, without reading any other items.
    """

    name = "live_candidates"
    output_mode = "update"

    def __init__(self, run: RunFolder, size: int) -> None:
        super().__init__(run)
        self._size = size
        self._lists = self.change_log(
            "lists",
            "cand_rank int, item_id string, interactions bigint, last_event_time timestamp_ntz",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        by_item = clean_visitor_events(stream_df).groupBy(
            col("itemid").cast("string").alias("item_id")
        )
        return by_item.agg(
            count("*").alias("interactions"),
            F.max("event_time").alias("last_event_time"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.unionByName(
            self._lists.read_last_changes(before=batch_id).drop("cand_rank")
        )
        latest_stats = candidates.groupBy("item_id").agg(
            *(F.max(name).alias(name) for name in batch_df.columns[1:])
        )
        sort_keys = [-col("interactions"), col("item_id")]
        self._lists.write(
            batch_id, top_n_rows(latest_stats, sort_keys, self._size, "cand_rank")
        )

    def table(self) -> DataFrame:
        return self._lists.read_last_changes()


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's running recency, frequency and monetary (RFM) inputs as invoice lines arrive.

    Returns one row per customer over all their purchases. An invoice or item seen in several batches counts once.
    """
    run = RunFolder.at(spark, output_dir)
    return CustomerTotals(run).catch_up(stream_table(run, data_dir, INVOICE_LINES))


def stream_weekly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain weekly invoice counts, updating past weeks when late lines arrive.

    Returns one row per ``week_ending`` with at least one purchase.
    """
    run = RunFolder.at(spark, output_dir)
    return WeeklyVolume(run).catch_up(stream_table(run, data_dir, INVOICE_LINES))


def stream_visitor_popularity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a live candidate list of the most frequent items in the web event stream.

    Returns one row per ``cand_rank``. Counts are exact, even for items that enter the list late.
    """
    run = RunFolder.at(spark, output_dir)
    return LiveCandidates(run, settings.candidates.size).catch_up(
        stream_table(run, data_dir, VISITOR_EVENTS)
    )
