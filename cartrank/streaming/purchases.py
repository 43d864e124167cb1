"""Streaming jobs that incrementally update a purchase table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartrank.functions.frames import cached
from cartrank.functions.values import total
from cartrank.operators.cleaning import (
    OUTCOMES,
    PURCHASE_COLUMNS,
    clean_invoice_lines,
    invoice_outcome,
    outcome_counts,
)
from cartrank.sources import invoice_exports
from cartrank.sources.run_folder import RunFolder
from cartrank.sources.tables import INVOICE_FILES, INVOICE_LINES
from cartrank.streaming.base import StreamJob, stream_table


class InvoiceIngestion(StreamJob):
    """Appends valid purchases from incoming invoice lines, and counts the lines dropped by each cleaning rule."""

    name = "invoice_ingestion"

    def __init__(self, run: RunFolder) -> None:
        super().__init__(run)
        self._purchases = self.change_log("purchases", PURCHASE_COLUMNS)
        self._outcomes = self.change_log(
            "outcomes", ", ".join(f"{outcome} bigint" for outcome in OUTCOMES)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._purchases.write(batch_id, clean_invoice_lines(batch_df))
        self._outcomes.write(batch_id, batch_df.agg(*outcome_counts(invoice_outcome())))

    def table(self) -> DataFrame:
        return self._purchases.read()

    def outcomes(self) -> DataFrame:
        """Return a single row with the cumulative line count for each outcome."""
        return self._outcomes.read().agg(
            *(total(outcome).alias(outcome) for outcome in OUTCOMES)
        )


class ExportUpsert(StreamJob):
    """Upserts purchases from the latest successful delivery of each export path.

    A register table tracks the active delivery for each path, and the output contains only those deliveries' rows.
    Each batch writes its rows first and updates the register last. That single write replaces all rows of a path, even
    if the new delivery is empty, and costs nothing for unchanged paths. Log compaction removes superseded rows.
    """

    name = "export_upsert"

    def __init__(self, run: RunFolder) -> None:
        super().__init__(run)
        file_ddl = "file_id bigint, file_path string"
        self._register = self.change_log(
            "register", f"{file_ddl}, delivered_at timestamp_ntz", key=("file_path",)
        )
        self._purchases = self.change_log(
            "purchases", f"{file_ddl}, {PURCHASE_COLUMNS}", still_needed=self._in_force
        )
        self._quarantine = self.change_log(
            "quarantine", f"{file_ddl}, line_no int, raw_line string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sort_key = invoice_exports.delivery_order()
        active_deliveries = self._register.read(before=batch_id).select(
            "file_path", sort_key.alias("in_force")
        )
        joined = invoice_exports.get_latest_successful_deliveries(batch_df).join(
            active_deliveries, "file_path", "left"
        )
        newer_deliveries = joined.filter(
            col("in_force").isNull() | (sort_key > col("in_force"))
        )
        with cached(invoice_exports.parse_records(newer_deliveries)) as records:
            self._purchases.write(
                batch_id,
                clean_invoice_lines(invoice_exports.get_well_formed_records(records)),
            )
            self._quarantine.write(
                batch_id, invoice_exports.get_malformed_records(records)
            )
        self._register.write(
            batch_id, newer_deliveries.select("file_id", "file_path", "delivered_at")
        )

    def table(self) -> DataFrame:
        return self._in_force(self._purchases.read())

    def _in_force(self, purchases: DataFrame, before: int | None = None) -> DataFrame:
        return purchases.join(self._register.read(before), "file_id", "left_semi")

    def quarantine(self) -> DataFrame:
        """Return the malformed records from all currently or previously active deliveries."""
        return self._quarantine.read()


def stream_ingest_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean invoice lines as they arrive and append each purchase to the stored table exactly once.

    The final table matches the output of ``ingest_invoices``, regardless of batch boundaries or
    job restarts.
    """
    run = RunFolder.at(spark, output_dir)
    return InvoiceIngestion(run).catch_up(stream_table(run, data_dir, INVOICE_LINES))


def stream_invoice_file_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming CSV exports into a purchase table, replacing a file's rows when it is redelivered.

    Rows include the ``file_id`` of the active delivery. Failed transfers and late-arriving older deliveries are
    ignored.
    """
    run = RunFolder.at(spark, output_dir)
    return ExportUpsert(run).catch_up(stream_table(run, data_dir, INVOICE_FILES))
