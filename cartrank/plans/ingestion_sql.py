"""DuckDB SQL queries that clean the raw datasets."""

OUTCOME = """CASE WHEN NOT coalesce(isfinite(customer_id), false) THEN 'missing_id'
    WHEN starts_with(invoice_no, 'C') THEN 'cancelled'
    WHEN quantity > 0 AND isfinite(unit_price) AND unit_price >= 0 THEN 'kept'
    ELSE 'bad_qty_price' END"""

PURCHASE_COLUMNS = r"""invoice_no,
    regexp_replace(stock_code, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g') AS stock_code,
    description, quantity, invoice_date, unit_price,
    trunc(customer_id)::HUGEINT::VARCHAR AS customer_id, quantity * unit_price AS amount"""

_LEDGER_LINES = """(
    SELECT * RENAME (invoice AS invoice_no, price AS unit_price, customer_no AS customer_id)
    FROM (FROM ledger_year_one UNION ALL BY NAME FROM ledger_year_two))"""

INGEST_INVOICES = (
    f"SELECT {PURCHASE_COLUMNS} FROM invoice_lines WHERE {OUTCOME} = 'kept'"
)

INGEST_LEDGER_SHEETS = (
    f"SELECT {PURCHASE_COLUMNS}, country FROM {_LEDGER_LINES} WHERE {OUTCOME} = 'kept'"
)

INGEST_VISITOR_EVENTS = """
SELECT epoch_ms(timestamp_ms) AS event_time, visitorid, event_type, itemid, transactionid
FROM visitor_events WHERE visitorid IS NOT NULL AND itemid IS NOT NULL"""

INGEST_GROCERY_ORDERS = """
SELECT order_id, product_id, add_to_cart_order, reordered,
    user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order
FROM grocery_order_lines JOIN grocery_orders USING (order_id)"""

CLEANING_AUDIT = f"""
WITH outcomes AS (
    SELECT 'D1' AS dataset_id, {OUTCOME} AS outcome, 1 AS line FROM invoice_lines
    UNION ALL SELECT 'D4', {OUTCOME}, 1 FROM {_LEDGER_LINES})
SELECT dataset_id, outcome, count(line) AS row_count
FROM (SELECT dataset_id, unnest(['missing_id', 'cancelled', 'bad_qty_price', 'kept']) AS outcome
    FROM (VALUES ('D1'), ('D4')) datasets(dataset_id))
LEFT JOIN outcomes USING (dataset_id, outcome) GROUP BY ALL"""
