from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from cartrank.functions.frames import create_small_df
from cartrank.sources import scratch, tables
from cartrank.sources.change_log import ChangeLog
from cartrank.sources.checksums import files_sha256, get_file_stats
from cartrank.sources.run_folder import MissingArtifactError


def test_csv_columns_are_matched_by_name_and_cast_to_schema(spark, tmp_path):
    (tmp_path / "ledger_year_one.csv").write_text(
        "Customer ID,Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Till\n"
        '17.0,1,007,"two\nlines, ""quoted""",3,2024-03-10 02:30:00,,4\n'
    )
    df = tables.LEDGER_YEAR_ONE.read(spark, str(tmp_path))
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in tables.LEDGER_YEAR_ONE.schema
    ]
    assert df.collect() == [
        (
            "1",
            "007",
            'two\nlines, "quoted"',
            3,
            datetime(2024, 3, 10, 2, 30),
            None,
            17.0,
        )
    ]


def test_read_raises_on_missing_column_or_table(spark, tmp_path):
    spark.range(1).toDF("order_id").write.parquet(
        str(tmp_path / "grocery_orders.parquet")
    )
    with pytest.raises(tables.SourceSchemaError, match="user_id"):
        tables.GROCERY_ORDERS.read(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="invoice_lines"):
        tables.INVOICE_LINES.read(spark, str(tmp_path))


def test_results_round_trip_through_csv_and_are_overwritten_on_rerun(spark, run):
    texts = [
        "007",
        "",
        " padded\t",
        'a,"b"\\',
        "two\nlines",
        "carriage\r\nreturn",
        "#hash",
        "null",
        "𝄞",
    ]
    rows = [
        (
            text,
            0.1 + 0.2,
            None,
            datetime(2024, 3, 10, 2, 30, 0, 7),
            date(2024, 1, 2),
            True,
        )
        for text in texts
    ]
    df = create_small_df(
        spark,
        rows,
        "text string, x double, gap bigint, moment timestamp_ntz, day date, flag boolean",
    )
    run.write_result("sample", df.limit(2))
    assert sorted(run.write_result("sample", df).collect()) == sorted(rows)


def test_incomplete_outputs_are_treated_as_missing(spark, run):
    run.write_table("cut", spark.range(3))
    Path(run.path("tables", "cut", "_SUCCESS")).unlink()
    run.write_document("cut", {"size": 3})
    Path(run.path("artifacts", "cut.json")).write_text('{"si')
    for read in (run.read_table, run.read_document, run.read_result):
        with pytest.raises(MissingArtifactError):
            read("cut")


@pytest.fixture
def digest(spark, tmp_path_factory):
    def compute_checksum(*contents: bytes, split_bytes: int = 64) -> str:
        folder = tmp_path_factory.mktemp("files")
        for index, content in enumerate(contents):
            (folder / f"part-{index}").write_bytes(content)
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        return files_sha256(spark, [str(folder)])

    yield compute_checksum
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_dataset_checksum_depends_on_content_not_file_names_or_splits(digest):
    large_content = bytes(range(256)) * 4
    checksum = digest(large_content, b"tiny")
    assert len(checksum) == 64
    assert (
        checksum
        == digest(b"tiny", large_content)
        == digest(large_content, b"tiny", split_bytes=10_000)
    )
    assert checksum != digest(large_content[:-1] + b"\xfe", b"tiny")
    assert checksum != digest(large_content, b"tiny", b"tiny")


def test_dataset_checksum_detects_moved_lines_and_missing_trailing_newline(digest):
    lines = [b"row %03d\n" % index for index in range(32)]
    orderings = [
        lines,
        [lines[1], lines[0], *lines[2:]],
        [*lines[:9], *lines[17:25], *lines[9:17], *lines[25:]],
    ]
    checksums = [digest(b"".join(ordering)) for ordering in orderings] + [
        digest(b"".join(lines)[:-1])
    ]
    checksums += [digest(b"a\nb\n", b"c\nd\n"), digest(b"a\nd\n", b"c\nb\n")]
    assert len(set(checksums)) == len(checksums)


@pytest.mark.parametrize(
    "table",
    [tables.GROCERY_ORDER_LINES, tables.INVOICE_FILES],
    ids=lambda table: table.name,
)
@pytest.mark.parametrize("broken", ["1,2,,,5", "1,2"])
def test_csv_row_with_wrong_field_count_is_rejected(spark, tmp_path, table, broken):
    # The malformed rows are synthetic test data.
    (tmp_path / f"{table.name}.csv").write_text(
        f"{','.join(table.schema.names)}\n1,2,,\n{broken}\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        table.read(spark, str(tmp_path)).select(table.schema.names[0]).collect()


def test_file_stats_change_when_file_is_added(spark, tmp_path):
    initial_stats = get_file_stats(spark, [str(tmp_path)])
    (tmp_path / "part").write_text("x")
    assert get_file_stats(spark, [str(tmp_path)]) != initial_stats


def test_change_log_upserts_replays_and_compacts(spark, tmp_path):
    schema = "name string, value bigint"
    log = ChangeLog(spark, str(tmp_path), schema, key=("name",), fan_in=2)
    assert log.read().collect() == []
    for version, rows in [
        (0, [("a", 0), ("b", 0)]),
        (1, [("a", 99), ("x", 99)]),
        (1, [("a", 1)]),
        (2, [("c", 2)]),
    ]:
        log.write(version, create_small_df(spark, rows, schema))
    log.write(3, create_small_df(spark, [("c", None)], schema))

    assert dict(log.read().collect()) == {"a": 1, "b": 0, "c": None}
    assert dict(log.read(before=2).collect()) == {"a": 1, "b": 0}
    assert log.read_last_changes(before=3).collect() == [("c", 2)]
    assert len({Path(file).parent for file in log.read().inputFiles()}) == 2


def test_append_only_log_compacts_in_tiers_and_drops_obsolete_rows(spark, tmp_path):
    log = ChangeLog(
        spark,
        str(tmp_path),
        "id bigint",
        fan_in=3,
        still_needed=lambda df, _: df.filter("id != 4"),
    )
    folder_counts = []
    for version in range(14):
        log.write(version, spark.range(version, version + 1, numPartitions=1))
        expected = [
            row_id for row_id in range(version + 1) if row_id != 4 or version < 6
        ]
        assert sorted(row.id for row in log.read().collect()) == expected
        folder_counts.append(
            len({Path(file).parent for file in log.read().inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert log.read_last_changes(before=10).collect() == [(9,)]


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    result_df = scratch.materialise(spark.range(3))
    assert result_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in result_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
