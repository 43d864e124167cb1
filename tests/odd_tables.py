"""Copy the raw tables and append edge-case rows. All appended rows, including the malformed ones, are synthetic."""

from __future__ import annotations

from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SPRING = datetime(2024, 4, 2, 9)
AUTUMN = datetime(2024, 10, 15, 9)
WINTER = datetime(2024, 12, 9, 9)
# This local time does not exist in time zones that observe US daylight saving time.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 250)
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"
RECORD = "900,77,mug,2,2024-03-10 02:30:00,1.5,31.0"

MALFORMED_RECORDS = (
    "900,77,too few,2",
    RECORD + ",",
    RECORD + ",extra",
    " ",
    ",77,no invoice,2,2024-05-01 10:00:00,1.5,31",
    '900,"",no code,2,2024-05-01 10:00:00,1.5,31',
    "900,77,no time,2,,1.5,31",
    "900,77,no such day,2,2024-02-30 10:00:00,1.5,31",
    "900,77,short time,2,2024-5-1 10:00:00,1.5,31",
    "900,77,date only,2,2024-05-01,1.5,31",
    "900,77,fraction,2.0,2024-05-01 10:00:00,1.5,31",
    "900,77,padded, 2,2024-05-01 10:00:00,1.5,31",
    "900,77,huge,99999999999999999999,2024-05-01 10:00:00,1.5,31",
    "900,77,not a number,2,2024-05-01 10:00:00,NaN,31",
    "900,77,suffix,2,2024-05-01 10:00:00,1.5d,31",
    "900,77,word,2,2024-05-01 10:00:00,1.5,walk-in",
)
WELL_FORMED_RECORDS = (
    RECORD,
    RECORD,
    '"901"," 077\t","a ""big"", red mug",3,2024-05-01 10:00:00,.5,4294967297.9',
    '902,77,"ends in a backslash\\",1,2024-05-01 10:00:00,0,31',
    '#903,77,12" plate,1,2024-05-01 10:00:00,0,31',
    '904,77,"",1,2024-05-01 10:00:00,2,31',
    '905,77,"' + 'long ""text"", ' * 2000 + '",1,2024-05-01 10:00:00,2,31',
    "906,77, guest ,1,2024-05-01 10:00:00,2,",
    "C907,77,returned,-1,2024-05-01 10:00:00,2,31",
    "908,77,no amounts,,2024-05-01 10:00:00,,31",
)


def _build_invoice_line_rows() -> list[tuple]:
    lines = [
        ("c1", " odd ", None, 1, DST_GAP_TIMESTAMP, 0.0, 7.9),
        ("c1", "odd", "named later", 1, SPRING, 0.004, 7.0),
        (" C2", "ODD", "", 3, SPRING, 2.0, 5e12),
        (
            "3",
            " \t",
            'a "quoted",\r\nbroken 𝄞 line that is rather long',
            1,
            SPRING,
            1.0,
            -0.5,
        ),
        ("C4", "odd", "a guest's return", -1, SPRING, 1.0, None),
        *(
            ("5", "odd", "bad id", 1, SPRING, 1.0, customer_id)
            for customer_id in (nan, inf, -inf)
        ),
        *(
            ("6", "odd", "bad price", 1, SPRING, price, 7.0)
            for price in (nan, inf, None, -0.01)
        ),
        *(
            ("7", "odd", "bad quantity", quantity, SPRING, 1.0, 7.0)
            for quantity in (0, None)
        ),
    ]
    # Add one invoice with lines for two customers in all three time windows, and one that spans midnight on Sunday.
    for timestamp in (SPRING, AUTUMN, WINTER):
        lines += [
            ("8", code, "shared", 1, timestamp, 1.0, customer_id)
            for code in ("odd", "")
            for customer_id in (7.0, 8.0)
        ]
    for timestamp in (datetime(2024, 6, 2, 23, 59, 59, 999999), datetime(2024, 6, 3)):
        lines.append(("9", "odd", "midnight", 1, timestamp, 1.0, 8.0))
    for size in (50, 51):
        lines += [
            (f"b{size}", f"box{item}", "boxed", 1, SPRING, 1.0, 9.0)
            for item in [*range(size), 0]
        ]
    return lines + [("10", "copy", "repeated", 1, SPRING, 1.0, 9.0)] * 300


def _build_invoice_file_rows() -> list[tuple]:
    deliveries = [
        (
            "mixed.csv",
            SPRING,
            "\r\n".join([HEADER, *WELL_FORMED_RECORDS, "", *MALFORMED_RECORDS]),
        ),
        ("emptied.csv", AUTUMN, HEADER),
        ("emptied.csv", SPRING, f"{HEADER}\n{RECORD}\n"),
        ("tied.csv", SPRING, f"{HEADER}\n{RECORD}"),
        ("tied.csv", SPRING, f"{HEADER}\n{RECORD}\n{RECORD}\n\n"),
        ("tied.csv", WINTER, None),
        ("TIED.csv", SPRING, ""),
        ("failed.csv", SPRING, None),
        *(
            ("restored.csv", timestamp, content)
            for timestamp, content in ((SPRING, "é"), (AUTUMN, "é"), (WINTER, "é"))
        ),
    ]
    return [(1_000_000 + i, *delivery) for i, delivery in enumerate(deliveries)]


EDGE_CASE_ROWS = {
    "invoice_lines": _build_invoice_line_rows(),
    "invoice_files": _build_invoice_file_rows(),
    "ledger_year_one": [("1", " x", None, 1, datetime(2022, 11, 2), 1.0, 3.0)] * 2,
    "ledger_year_two": [
        ("1", None, " x", 1, datetime(2022, 11, 2), customer, 1.0, None)
        for customer in (3.0, nan)
    ],
    "visitor_events": [
        (-1, 1, None, 9, None),
        (1710037800001, 1, "view", 10, None),
        (0, None, "view", 9, None),
    ],
    "grocery_orders": [
        (9_000_001, 9_000_001, None, 1, None, None, None),
        (9_000_002, 1, "test", 500, 0, 0, 1.0),
    ],
    "grocery_order_lines": [
        (9_000_001, 10, None, None),
        (9_000_001, 9, 1, 0),
        (9_000_001, 9, 1, 0),
        (-5, 9, 1, 0),
    ],
    "recommendation_requests": [
        *[(9_000_001, "7", None, WINTER)] * 3,
        (9_000_002, "7", 2_147_483_647, WINTER),
        (9_000_003, "7", -2, WINTER),
        (9_000_004, "7.0", 3, WINTER),
        (9_000_005, "", 3, WINTER),
        (9_000_006, None, 3, WINTER),
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
