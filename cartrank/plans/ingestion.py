"""Jobs that clean the four raw datasets, write them as tables and audit the dropped rows."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, countDistinct, lit
from pyspark.sql.types import StructType

from cartrank.functions.concurrency import map_concurrently, run_concurrently
from cartrank.functions.frames import create_small_df, union_with_tag
from cartrank.operators.cleaning import OUTCOMES, outcome_counts
from cartrank.plans.datasets import (
    DATASETS,
    GROCERY,
    INVOICES,
    LEDGER,
    WEB_EVENTS,
    Dataset,
)
from cartrank.sources import files
from cartrank.sources.checksums import files_match, files_sha256, get_file_stats
from cartrank.sources.run_folder import RunFolder

DATASET_MANIFEST = "dataset_manifest"
_CARD_SCHEMA = (
    "dataset_id string, raw_rows bigint, filtered_rows bigint, missing_ids_removed bigint, "
    "cancellations_removed bigint, invalid_qty_price_removed bigint, unique_customers bigint, unique_items bigint, "
    "first_date date, last_date date, raw_sha256 string, cleaned_sha256 string"
)
_PROVENANCE_SCHEMA = (
    "dataset_name string, source_tables array<string>, cancellation_policy string, missing_id_policy string, "
    "cleaned_path string"
)


def _load_raw_rows(run: RunFolder, data_dir: str, dataset: Dataset) -> DataFrame:
    """Load the raw rows. Multi-part datasets are unioned into a stored table, reused until the source files change."""
    if len(dataset.parts) == 1:
        return dataset.raw(run.spark, data_dir)
    table_name = f"{dataset.table}_raw"
    source_stats = {
        "sources": get_file_stats(run.spark, dataset.raw_paths(run.spark, data_dir))
    }
    if not run.has_table(table_name) or run.find_document(table_name) != source_stats:
        run.write_document(table_name, {})
        run.write_table(table_name, dataset.raw(run.spark, data_dir))
        run.write_document(table_name, source_stats)
    return run.read_table(table_name)


def ingest(run: RunFolder, data_dir: str, dataset: Dataset) -> DataFrame:
    """Write a dataset's cleaned table, sorted by timestamp if it has one, and the dropped row count for each rule."""
    raw_df = _load_raw_rows(run, data_dir, dataset)
    cleaned_df = dataset.cleaned(run.spark, data_dir, raw_df)
    stored_df, outcomes = run_concurrently(
        run.spark,
        lambda: run.write_table(
            dataset.table,
            cleaned_df,
            order_by=dataset.time if dataset.has_clock else None,
        ),
        lambda: raw_df.agg(*outcome_counts(dataset.outcome())).first(),
    )
    counts = {
        "raw_rows": sum(outcomes),
        "filtered_rows": stored_df.count() if dataset.lookups else outcomes.kept,
        "missing_ids_removed": outcomes.missing_id,
        "cancellations_removed": outcomes.cancelled,
        "invalid_qty_price_removed": outcomes.bad_qty_price,
    }
    run.write_document(f"{dataset.table}_counts", counts)
    return stored_df


def load_or_ingest_purchases(run: RunFolder, data_dir: str) -> DataFrame:
    """Return the run's purchase table, ingesting it first if it does not exist."""
    return (
        run.read_table(INVOICES.table)
        if run.has_table(INVOICES.table)
        else ingest(run, data_dir, INVOICES)
    )


def ingest_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw invoice lines into the purchase table, dropping guest purchases, cancellations and invalid amounts.

    Returns one row per purchase, including duplicates, with a string ``customer_id``, a trimmed ``stock_code`` and
    its ``amount``. The table is written in time order, along with the dropped row count for each rule.
    """
    return ingest(RunFolder.at(spark, output_dir), data_dir, INVOICES)


def ingest_visitor_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the web event log as timestamped interactions with non-null visitor and item IDs.

    All event types are kept, since views, cart additions and checkouts all signal interest. ``event_time`` is UTC.
    """
    return ingest(RunFolder.at(spark, output_dir), data_dir, WEB_EVENTS)


def ingest_grocery_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest grocery order lines, enriched with the user ID and order sequence number.

    These orders have no dates, so downstream jobs use ``order_number`` as the time column. Lines with no matching
    order are dropped.
    """
    return ingest(RunFolder.at(spark, output_dir), data_dir, GROCERY)


def ingest_ledger_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the two yearly ledger sheets by column name and apply the invoice cleaning rules.

    The sheets overlap, and lines present in both are not deduplicated. Only the second sheet has a ``country`` column.
    """
    return ingest(RunFolder.at(spark, output_dir), data_dir, LEDGER)


def _ingest_with_card(run: RunFolder, data_dir: str, dataset_id: str) -> dict[str, Any]:
    spark, dataset = run.spark, DATASETS[dataset_id]
    cleaned_df = ingest(run, data_dir, dataset)
    event_date = (col(dataset.time) if dataset.has_clock else lit(None)).cast("date")
    stats_df = cleaned_df.agg(
        countDistinct(dataset.user).alias("unique_customers"),
        countDistinct(dataset.item).alias("unique_items"),
        F.min(event_date).alias("first_date"),
        F.max(event_date).alias("last_date"),
    )
    cleaned_path = files.qualify_path(spark, run.path("tables", dataset.table))
    stats, raw_sha256, cleaned_sha256 = run_concurrently(
        spark,
        stats_df.first,
        lambda: files_sha256(spark, dataset.raw_paths(spark, data_dir)),
        lambda: files_sha256(spark, [cleaned_path]),
    )
    return {
        "dataset_id": dataset_id,
        **run.read_document(f"{dataset.table}_counts"),
        **stats.asDict(),
        "raw_sha256": raw_sha256,
        "cleaned_sha256": cleaned_sha256,
        "dataset_name": dataset.title,
        "source_tables": [source.name for source in dataset.sources],
        "cancellation_policy": dataset.cancellation_policy,
        "missing_id_policy": dataset.missing_id_policy,
        "cleaned_path": cleaned_path,
    }


def ingest_all_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all four datasets and write their dataset cards to a summary table and a manifest with checksums.

    Returns one row per ``dataset_id`` with the raw row count, the rows dropped by each rule, and the cleaned data's
    distinct customer and item counts and date range. The checksums allow later file changes to be detected.
    The stored cards also include the provenance metadata reported by ``dataset_provenance``.
    """
    run = RunFolder.at(spark, output_dir)
    cards = map_concurrently(
        spark, DATASETS, lambda dataset_id: _ingest_with_card(run, data_dir, dataset_id)
    )
    manifest = {
        name: {**card, "raw_paths": DATASETS[name].raw_paths(spark, data_dir)}
        for name, card in cards.items()
    }
    run.write_document(DATASET_MANIFEST, manifest)
    table = create_small_df(
        spark,
        (card.values() for card in cards.values()),
        f"{_CARD_SCHEMA}, {_PROVENANCE_SCHEMA}",
    )
    table = table.withColumn("source_tables", array_join("source_tables", " "))
    return run.write_summary("ingest_all_datasets", table).select(
        StructType.fromDDL(_CARD_SCHEMA).names
    )


def dataset_provenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each dataset's sources and cleaning policies, and verify its cleaned table against the manifest.

    Returns one row per ``dataset_id`` in the manifest, ingesting the datasets first if no manifest exists. The table
    at ``cleaned_path`` is counted and checksummed. A missing table is reported with 0 rows and a checksum mismatch,
    and is not rebuilt.
    """
    run = RunFolder.at(spark, output_dir)
    if run.find_document(DATASET_MANIFEST) is None:
        ingest_all_datasets(spark, data_dir, run.root)
    manifest = run.read_document(DATASET_MANIFEST)
    provenance_fields = StructType.fromDDL(_PROVENANCE_SCHEMA).names

    def build_provenance_row(dataset_id: str) -> tuple:
        card = manifest[dataset_id]
        row_count = 0
        checksum_matches = False
        if files.exists(spark, path := card["cleaned_path"]):
            # Use an explicit schema and ignore corrupt files so an empty or corrupt table is reported without raising.
            row_count = (
                spark.read.schema("unread int")
                .option("ignoreCorruptFiles", True)
                .parquet(path)
                .count()
            )
            checksum_matches = files_match(spark, [path], card["cleaned_sha256"])
        return (
            dataset_id,
            *(card[field] for field in provenance_fields),
            row_count,
            checksum_matches,
        )

    schema = f"dataset_id string, {_PROVENANCE_SCHEMA}, stored_rows bigint, checksum_matches boolean"
    return create_small_df(
        spark, map_concurrently(spark, manifest, build_provenance_row).values(), schema
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines of both invoice datasets by the first cleaning rule they fail.

    Returns one row per ``dataset_id`` and ``outcome``. Each line is counted once, so a dataset's counts sum to its
    raw row count.
    """

    def count_outcomes(dataset: Dataset) -> DataFrame:
        counts = dataset.raw(spark, data_dir).agg(*outcome_counts(dataset.outcome()))
        return counts.unpivot([], list(OUTCOMES), "outcome", "row_count")

    return union_with_tag(
        {name: count_outcomes(DATASETS[name]) for name in ("D1", "D4")}, "dataset_id"
    )
