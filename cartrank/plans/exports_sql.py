"""DuckDB SQL queries that parse, audit and checksum the invoice exports."""

from cartrank.plans.ingestion_sql import OUTCOME, PURCHASE_COLUMNS

RECORDS = r"""
usable AS (
    FROM invoice_files WHERE csv_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY delivered_at DESC, file_id DESC) = 1),
lines AS (SELECT file_id, file_path, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line FROM usable),
fields AS (
    SELECT file_id, file_path, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS f
    FROM lines WHERE line <> ''),
records AS (
    SELECT file_id, file_path, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
        try_cast(f[4] AS BIGINT) AS quantity, try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS invoice_date,
        try_cast(f[6] AS DOUBLE) AS unit_price, try_cast(f[7] AS DOUBLE) AS customer_id,
        len(f) = 7 AND f[1] IS NOT NULL AND f[2] IS NOT NULL
            AND coalesce(strftime(invoice_date, '%Y-%m-%d %H:%M:%S') = f[5], false)
            AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?\d+') AND quantity IS NOT NULL)
            AND coalesce(regexp_full_match(f[6], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), true)
            AND coalesce(regexp_full_match(f[7], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), true) AS is_well_formed
    FROM fields)"""

EXPORT_PURCHASES = f"""
WITH {RECORDS}
SELECT file_id, file_path, {PURCHASE_COLUMNS} FROM records WHERE is_well_formed AND {OUTCOME} = 'kept'"""

INGEST_INVOICE_FILES = f"SELECT * EXCLUDE (file_id) FROM ({EXPORT_PURCHASES})"

INVOICE_FILE_AUDIT = f"""
WITH {RECORDS},
outcomes AS (SELECT file_id, if(is_well_formed, {OUTCOME}, 'malformed') AS outcome FROM records)
SELECT file_path, file_id, count(outcome) AS records,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'missing_id') AS missing_id,
    count(*) FILTER (outcome = 'cancelled') AS cancelled,
    count(*) FILTER (outcome = 'bad_qty_price') AS bad_qty_price,
    count(*) FILTER (outcome = 'kept') AS kept
FROM (SELECT DISTINCT file_path FROM invoice_files)
LEFT JOIN usable USING (file_path) LEFT JOIN outcomes USING (file_id) GROUP BY ALL"""

FILE_CHECKSUMS = """
SELECT file_id, file_path, strlen(csv_text) AS byte_count, sha256(csv_text) AS sha256 FROM invoice_files"""

VERIFY_FILE_CHECKSUMS = """
SELECT file_path, count(*) AS deliveries,
    first(sha256(csv_text) ORDER BY delivered_at, file_id) FILTER (csv_text IS NOT NULL) AS expected_sha256,
    last(sha256(csv_text) ORDER BY delivered_at, file_id) AS actual_sha256,
    CASE WHEN actual_sha256 IS NULL THEN 'missing' WHEN actual_sha256 = expected_sha256 THEN 'match'
        ELSE 'mismatch' END AS status
FROM invoice_files GROUP BY file_path"""
