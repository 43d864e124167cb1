"""CSV invoice exports that branches deliver as whole files, sometimes more than once."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    from_csv,
    length,
    posexplode,
    row_number,
    sha2,
    split,
    struct,
)

from cartrank.functions.frames import repartition_for_compute
from cartrank.sources.tables import INVOICE_LINES

LINES_PER_CHUNK = 1000

# Required formats for typed fields. Spark's casts alone would also accept padding, 'NaN' or '1d'.
_DECIMAL = r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?"
_FIELD_FORMATS = {
    "quantity": r"[+-]?[0-9]++",
    "invoice_date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "unit_price": _DECIMAL,
    "customer_id": _DECIMAL,
}
_REQUIRED_FIELDS = ("invoice_no", "stock_code", "invoice_date")
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "unreadable"}


def delivery_order() -> Column:
    """Return the sort key for deliveries of the same file path."""
    return struct("delivered_at", "file_id")


def with_checksums(deliveries: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with the length and SHA-256 digest of its UTF-8 bytes."""
    content = col("csv_text").cast("binary")
    checksums = {
        "byte_count": length(content).cast("bigint"),
        "sha256": sha2(content, 256),
    }
    return deliveries.withColumns(checksums).drop("csv_text")


def get_latest_successful_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest successful delivery for each file path."""
    newest_first = Window.partitionBy("file_path").orderBy(
        desc("delivered_at"), desc("file_id")
    )
    successful = deliveries.filter(col("csv_text").isNotNull())
    return (
        successful.withColumn("age", row_number().over(newest_first))
        .filter("age = 1")
        .drop("age")
    )


def parse_records(deliveries: DataFrame) -> DataFrame:
    """Parse records into ``file_id``, ``file_path``, ``line_no``, ``raw_line``, typed fields and ``is_malformed``."""
    lines = deliveries.select(
        "file_id",
        "file_path",
        posexplode(split("csv_text", r"\r?\n")).alias("position", "raw_line"),
    ).filter("position > 0 AND raw_line <> ''")
    # Repartition by chunk rather than by file, so that a very large export is parsed by many tasks.
    lines = repartition_for_compute(
        lines, "file_id", expr(f"position DIV {LINES_PER_CHUNK}")
    )

    schema = INVOICE_LINES.schema
    string_schema = ", ".join(
        f"{name} string" for name in [*schema.names, "unreadable"]
    )
    raw_cols = col("text")
    typed_cols = {
        field.name: raw_cols[field.name].try_cast(field.dataType) for field in schema
    }
    checks = [
        raw_cols["unreadable"].isNull(),
        *(raw_cols[name].isNotNull() for name in _REQUIRED_FIELDS),
    ]
    for name, pattern in _FIELD_FORMATS.items():
        checks.append(
            raw_cols[name].isNull()
            | (raw_cols[name].rlike(rf"\A{pattern}\z") & typed_cols[name].isNotNull())
        )
    return lines.withColumn(
        "text", from_csv("raw_line", string_schema, _CSV_OPTIONS)
    ).select(
        "file_id",
        "file_path",
        (col("position") + 1).alias("line_no"),
        "raw_line",
        *(column.alias(name) for name, column in typed_cols.items()),
        (~reduce(and_, checks)).alias("is_malformed"),
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the malformed records, with the source location and raw text needed to fix them."""
    return records.filter("is_malformed").select(
        "file_id", "file_path", "line_no", "raw_line"
    )


def get_well_formed_records(records: DataFrame) -> DataFrame:
    """Return the well-formed records as raw invoice lines with their ``file_id`` and ``file_path``."""
    return records.filter("NOT is_malformed").drop(
        "line_no", "raw_line", "is_malformed"
    )
