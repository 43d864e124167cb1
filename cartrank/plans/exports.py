"""Ingestion, per-file audit and integrity check jobs for CSV invoice exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by, when

from cartrank.functions.concurrency import run_concurrently
from cartrank.operators.cleaning import (
    clean_invoice_lines,
    invoice_outcome,
    outcome_counts,
)
from cartrank.sources import invoice_exports
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.scratch import materialise
from cartrank.sources.tables import INVOICE_FILES

logger = logging.getLogger(__name__)


def ingest_invoice_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each export's latest successful delivery, quarantine malformed records and write the purchases.

    Returns one row per purchase with its source ``file_path``. Malformed records do not fail the job; they are
    written to ``export_quarantine`` with their line number and raw text.
    """
    run = RunFolder.at(spark, output_dir)
    deliveries = invoice_exports.get_latest_successful_deliveries(
        INVOICE_FILES.read(spark, data_dir)
    )
    records = materialise(invoice_exports.parse_records(deliveries))
    purchases = clean_invoice_lines(
        invoice_exports.get_well_formed_records(records)
    ).drop("file_id")
    stored_purchases, _ = run_concurrently(
        spark,
        lambda: run.write_table("export_purchases", purchases),
        lambda: run.write_table(
            "export_quarantine", invoice_exports.get_malformed_records(records)
        ),
    )
    return stored_purchases


def invoice_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each export path, count the records that were malformed, dropped by each rule or kept.

    Use this to identify branches with data quality issues. A path whose transfers all failed has a null ``file_id``
    and zero counts.
    """
    deliveries = INVOICE_FILES.read(spark, data_dir)
    successful_delivery_order = when(
        col("csv_text").isNotNull(), invoice_exports.delivery_order()
    )
    latest_file_ids = deliveries.groupBy("file_path").agg(
        F.max(successful_delivery_order)["file_id"].alias("file_id")
    )
    records = invoice_exports.parse_records(
        invoice_exports.get_latest_successful_deliveries(deliveries)
    )
    outcome = (
        when(col("is_malformed"), "malformed")
        .otherwise(invoice_outcome())
        .alias("outcome")
    )
    counts = (
        records.select("file_path", outcome)
        .groupBy("file_path")
        .agg(
            count("*").alias("records"),
            count_if(col("outcome") == "malformed").alias("malformed"),
            *outcome_counts(col("outcome")),
        )
    )
    return latest_file_ids.join(counts, "file_path", "left").fillna(
        0, counts.columns[1:]
    )


def file_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the size and SHA-256 digest of every delivery to a JSON manifest.

    Returns one row per ``file_id``. Both values are computed from the unmodified text encoded as UTF-8, and are null
    for a failed transfer.
    """
    checksums = invoice_exports.with_checksums(
        INVOICE_FILES.read(spark, data_dir)
    ).drop("delivered_at")
    return RunFolder.at(spark, output_dir).write_manifest("file_checksums", checksums)


def verify_file_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify each path's latest delivery against the digest of its first successful delivery.

    Returns one row per ``file_path`` with a ``status`` of 'match', 'mismatch' or 'missing' (latest transfer failed).

    Verification failures do not fail the job. They are logged, and the overall result is written as the job's status.
    """
    run = RunFolder.at(spark, output_dir)
    checksums = materialise(
        invoice_exports.with_checksums(INVOICE_FILES.read(spark, data_dir))
    )
    delivery_order = invoice_exports.delivery_order()
    by_path = checksums.groupBy("file_path")
    first_digest = min_by("sha256", when(col("sha256").isNotNull(), delivery_order))
    manifest = run.write_manifest(
        "expected_checksums", by_path.agg(first_digest.alias("expected_sha256"))
    )

    latest = by_path.agg(
        count("*").alias("deliveries"),
        max_by("sha256", delivery_order).alias("actual_sha256"),
    )
    actual = col("actual_sha256")
    status = (
        when(actual.isNull(), "missing")
        .when(actual == col("expected_sha256"), "match")
        .otherwise("mismatch")
    )
    comparison = latest.join(manifest, "file_path", "left").select(
        "file_path",
        "deliveries",
        "expected_sha256",
        "actual_sha256",
        status.alias("status"),
    )
    report = run.write_table("checksum_report", comparison)

    failure_count = report.filter("status <> 'match'").count()
    run.write_status(
        "verify_file_checksums", passed=not failure_count, failing_files=failure_count
    )
    if failure_count:
        logger.warning("checksum verification failed for %d files", failure_count)
    return report
