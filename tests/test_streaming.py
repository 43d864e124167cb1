from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from cartrank.plans.ingestion_sql import CLEANING_AUDIT
from cartrank.plans.study import read_purchases
from cartrank.sources import tables
from cartrank.sources.tables import SourceSchemaError, SourceTable
from cartrank.streaming import purchases_sql, totals_sql
from cartrank.streaming.base import StreamJob, stream_table
from cartrank.streaming.purchases import ExportUpsert, InvoiceIngestion
from cartrank.streaming.totals import CustomerTotals, LiveCandidates, WeeklyVolume
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import MALFORMED_RECORDS


def run_with_interruptions(
    job: StreamJob, source: SourceTable, data_dir: str, landing_dir: Path
) -> DataFrame:
    """Stream a randomly ordered table as three files, simulating a crash and restart.

    The job fails after the second batch is written but before it is committed. The third file is added before the restart.
    """
    table = pq.read_table(f"{data_dir}/{source.name}.parquet")
    *early_parts, late_part = (
        table.take(part)
        for part in np.array_split(np.random.default_rng(5).permutation(len(table)), 3)
    )
    source_dir = landing_dir / f"{source.name}.parquet"
    source_dir.mkdir()
    for index, part in enumerate(early_parts):
        pq.write_table(part, source_dir / f"early-{index}.parquet")

    def store_then_crash(batch_df: DataFrame, batch_id: int) -> None:
        type(job).store(job, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash before the batch is committed")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash before"
    ):
        patch.setattr(job, "store", store_then_crash)
        job.catch_up(stream_table(job.run, str(landing_dir), source))
    pq.write_table(late_part, source_dir / "late.parquet")
    return job.catch_up(stream_table(job.run, str(landing_dir), source))


def test_ingestion_is_exactly_once_across_restart(odd_dir, run, tmp_path):
    job = InvoiceIngestion(run)
    result_df = run_with_interruptions(job, tables.INVOICE_LINES, odd_dir, tmp_path)
    assert_same_rows(result_df, run_sql(odd_dir, purchases_sql.STREAM_INGEST_INVOICES))
    audit_rows = [
        row
        for row in run_sql(odd_dir, CLEANING_AUDIT).to_pylist()
        if row["dataset_id"] == "D1"
    ]
    assert job.outcomes().first().asDict() == {
        row["outcome"]: row["row_count"] for row in audit_rows
    }


def test_stream_rejects_modified_single_file_source(odd_dir, run, tmp_path):
    lines = pq.read_table(f"{odd_dir}/invoice_lines.parquet")
    job = InvoiceIngestion(run)
    pq.write_table(lines[:100], tmp_path / "invoice_lines.parquet")
    first_count, rerun_count = (
        job.catch_up(stream_table(run, str(tmp_path), tables.INVOICE_LINES)).count()
        for _ in range(2)
    )
    assert first_count == rerun_count > 0
    pq.write_table(lines, tmp_path / "invoice_lines.parquet")
    with pytest.raises(SourceSchemaError, match="has changed"):
        stream_table(run, str(tmp_path), tables.INVOICE_LINES)


def test_csv_folder_is_streamed_in_place(spark, odd_dir, run, tmp_path):
    lines = pq.read_table(f"{odd_dir}/invoice_lines.parquet")
    job = InvoiceIngestion(run)
    (tmp_path / "invoice_lines.csv").mkdir()
    for index, part in enumerate([lines[:100], lines[100:300]]):
        pyarrow.csv.write_csv(part, tmp_path / "invoice_lines.csv" / f"{index}.csv")
        result_df = job.catch_up(stream_table(run, str(tmp_path), tables.INVOICE_LINES))
        assert_same_rows(result_df, read_purchases(spark, str(tmp_path)))


def test_compaction_drops_rows_from_superseded_deliveries(spark, odd_dir, run):
    job = ExportUpsert(run)
    deliveries_df = tables.INVOICE_FILES.read(spark, odd_dir)
    first_delivery, second_delivery = (
        deliveries_df.filter("file_path = 'emptied.csv'")
        .orderBy("delivered_at")
        .collect()
    )
    job.store(
        deliveries_df.filter(
            f"file_id = {first_delivery.file_id} OR file_path = 'mixed.csv'"
        ),
        30,
    )
    job.store(deliveries_df.filter(f"file_id = {second_delivery.file_id}"), 31)
    snapshot = job.table().toArrow()
    job.store(deliveries_df.limit(0), 32)
    compacted_df = spark.read.parquet(
        run.path("streams", job.name, "purchases", "changes-00000032")
    )
    assert_same_rows(compacted_df.drop("version"), snapshot)
    assert_same_rows(job.table(), snapshot)


def test_export_upsert_keeps_latest_delivery_regardless_of_arrival_order(
    odd_dir, run, tmp_path
):
    job = ExportUpsert(run)
    result_df = run_with_interruptions(job, tables.INVOICE_FILES, odd_dir, tmp_path)
    assert_same_rows(
        result_df, run_sql(odd_dir, purchases_sql.STREAM_INVOICE_FILE_UPSERT)
    )
    assert job.quarantine().filter("file_path = 'mixed.csv'").count() == len(
        MALFORMED_RECORDS
    )


@pytest.mark.parametrize("newest_first", [True, False])
def test_newer_empty_delivery_deletes_rows_for_its_file_path(
    spark, odd_dir, run, newest_first
):
    job = ExportUpsert(run)
    deliveries_df = tables.INVOICE_FILES.read(spark, odd_dir).filter(
        "file_path = 'emptied.csv'"
    )
    row_counts = []
    for batch_id, row in enumerate(
        deliveries_df.orderBy("delivered_at", ascending=not newest_first).collect()
    ):
        job.store(deliveries_df.filter(f"file_id = {row.file_id}"), batch_id)
        row_counts.append(job.table().count())
    assert row_counts == ([0, 0] if newest_first else [1, 0])


@pytest.mark.parametrize(
    ("make_job", "source", "sql"),
    [
        (CustomerTotals, tables.INVOICE_LINES, totals_sql.STREAM_CUSTOMER_TOTALS),
        (WeeklyVolume, tables.INVOICE_LINES, totals_sql.STREAM_WEEKLY_VOLUME),
        (
            lambda run: LiveCandidates(run, size=25),
            tables.VISITOR_EVENTS,
            f"FROM ({totals_sql.STREAM_VISITOR_POPULARITY}) WHERE cand_rank <= 25",
        ),
    ],
    ids=["customers", "weeks", "items"],
)
def test_running_totals_handle_out_of_order_data_and_restart(
    odd_dir, run, tmp_path, make_job, source, sql
):
    assert_same_rows(
        run_with_interruptions(make_job(run), source, odd_dir, tmp_path),
        run_sql(odd_dir, sql),
    )
