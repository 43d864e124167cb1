from __future__ import annotations

import csv
import shutil
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from cartrank.plans import estimates, exports, ingestion, splits
from cartrank.sources import invoice_exports
from cartrank.sources.tables import INVOICE_FILES
from tests.compare import assert_same_rows
from tests.odd_tables import MALFORMED_RECORDS, WELL_FORMED_RECORDS


def test_purchases_are_written_in_time_order_and_row_counts_reconcile(
    spark, odd_dir, run, uncoalesced
):
    ingestion.ingest_invoices(spark, odd_dir, run.root)
    ingested_count = ingestion.ingest_invoices(spark, odd_dir, run.root).count()

    part_files = sorted(Path(run.path("tables", "purchases")).glob("part-*"))
    timestamps = [
        ts
        for part_file in part_files
        for ts in pq.read_table(part_file)["invoice_date"].to_pylist()
    ]
    assert len(part_files) > 1 and timestamps == sorted(timestamps)
    counts = run.read_document("purchases_counts")
    assert counts["filtered_rows"] == ingested_count == len(timestamps)
    assert (
        counts.pop("raw_rows")
        == sum(counts.values())
        == pq.read_table(f"{odd_dir}/invoice_lines.parquet").num_rows
    )


@pytest.mark.parametrize(
    "job", [ingestion.ingest_visitor_events, ingestion.ingest_grocery_orders]
)
def test_csv_with_header_produces_same_table_as_parquet(spark, odd_dir, tmp_path, job):
    for name in ("visitor_events", "grocery_orders", "grocery_order_lines"):
        pyarrow.csv.write_csv(
            pq.read_table(f"{odd_dir}/{name}.parquet"), tmp_path / f"{name}.csv"
        )
    assert_same_rows(job(spark, str(tmp_path)), job(spark, odd_dir))


def test_combined_ledger_is_reused_until_a_sheet_changes(spark, odd_dir, tmp_path, run):
    data_dir = shutil.copytree(odd_dir, tmp_path / "data")

    def ingest() -> tuple[int, list[str]]:
        row_count = ingestion.ingest_ledger_sheets(
            spark, str(data_dir), run.root
        ).count()
        return row_count, sorted(run.read_table("ledger_purchases_raw").inputFiles())

    first_result = ingest()
    assert ingest() == first_result
    sheet_path = data_dir / "ledger_year_one.parquet"
    pq.write_table(pq.read_table(sheet_path).slice(0, 10), sheet_path)
    assert ingest()[0] < first_result[0]


def test_export_parsing_matches_csv_module(spark, odd_dir):
    mixed_df = INVOICE_FILES.read(spark, odd_dir).filter("file_path = 'mixed.csv'")
    valid_df = (
        invoice_exports.parse_records(mixed_df)
        .filter("NOT is_malformed")
        .orderBy("line_no")
    )
    expected = [
        tuple(field or None for field in fields[:3])
        for fields in csv.reader(WELL_FORMED_RECORDS)
    ]
    assert (
        valid_df.select("invoice_no", "stock_code", "description").collect() == expected
    )


def test_malformed_records_are_quarantined_unchanged(spark, odd_dir, run):
    for _ in range(2):
        exports.ingest_invoice_files(spark, odd_dir, run.root)
    quarantined_df = (
        run.read_table("export_quarantine")
        .filter("file_path = 'mixed.csv'")
        .orderBy("line_no")
    )
    assert tuple(row.raw_line for row in quarantined_df.collect()) == MALFORMED_RECORDS


def test_checksum_failures_are_reported_without_raising(spark, odd_dir, run):
    status = dict(
        exports.verify_file_checksums(spark, odd_dir, run.root)
        .select("file_path", "status")
        .collect()
    )
    assert [status[f"{name}.csv"] for name in ("restored", "emptied", "tied")] == [
        "match",
        "mismatch",
        "missing",
    ]
    assert run.has_failed("verify_file_checksums")


def test_provenance_tracks_cleaned_tables_and_flags_missing_or_modified_ones(
    spark, odd_dir, run, tmp_path
):
    before = {
        row.dataset_id: row
        for row in ingestion.dataset_provenance(spark, odd_dir, run.root).collect()
    }
    cards = {
        card.dataset_id: card
        for card in run.read_result("ingest_all_datasets").collect()
    }
    assert (
        before["D3"].source_tables
        == ["grocery_order_lines", "grocery_orders"]
        == cards["D3"].source_tables.split()
    )
    assert (
        len({row.dataset_name for row in before.values()})
        == len({row.cleaned_path for row in before.values()})
        == 4
    )
    assert all(
        all(row) and row.stored_rows == cards[dataset_id].filtered_rows
        for dataset_id, row in before.items()
    )

    # Simulate a missing table (D1), a duplicated part file (D2) and a corrupt part file (D3).
    manifest = run.read_document("dataset_manifest")
    run.write_document(
        "dataset_manifest",
        manifest | {"D1": manifest["D1"] | {"cleaned_path": str(tmp_path / "lost")}},
    )
    part_file = next(Path(run.path("tables", "visitor_events")).glob("part-*"))
    shutil.copy(part_file, part_file.with_name("part-copy.parquet"))
    next(Path(run.path("tables", "grocery_lines")).glob("part-*")).write_bytes(
        b"not a Parquet file"
    )
    after = {
        row.dataset_id: row[-2:]
        for row in ingestion.dataset_provenance(spark, odd_dir, run.root).collect()
    }
    assert after["D1"] == (0, False) and not (tmp_path / "lost").exists()
    assert after["D2"] == (
        before["D2"].stored_rows + pq.read_metadata(part_file).num_rows,
        False,
    )
    assert (
        after["D3"] < (before["D3"].stored_rows,)
        and not after["D3"][1]
        and after["D4"] == before["D4"][-2:]
    )


def test_distinct_count_estimates_ignore_duplicates_and_row_order(
    spark, odd_dir, tmp_path
):
    events_df = spark.range(50_000).selectExpr(
        "id AS timestamp_ms",
        "id AS visitorid",
        "'view' AS event_type",
        "-id AS itemid",
        "id AS transactionid",
    )
    cards = []
    for name, df in {
        "once": events_df,
        "twice": events_df.union(events_df).repartition(5),
    }.items():
        data_dir = shutil.copytree(
            odd_dir, tmp_path / name, ignore=shutil.ignore_patterns("visitor_events*")
        )
        df.write.parquet(str(data_dir / "visitor_events.parquet"))
        cards.append(
            estimates.approx_dataset_cards(spark, str(data_dir))
            .filter("dataset_id = 'D2'")
            .first()
        )
    assert [card.interactions for card in cards] == [50_000, 100_000]
    assert cards[0][2:] == cards[1][2:] == pytest.approx([50_000] * 3, rel=0.05)
