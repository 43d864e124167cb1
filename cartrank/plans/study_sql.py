"""Common table expressions for the time splits and candidates, shared by the other DuckDB queries."""

from cartrank.plans.ingestion_sql import INGEST_INVOICES

# Requires a ``log`` CTE of interactions with a ``split_name`` column.
WINDOWED_LOG = """
history AS (FROM log WHERE split_name <> 'test'),
positives AS (SELECT DISTINCT split_name, customer_id, stock_code FROM log),
seen AS (SELECT DISTINCT customer_id, stock_code FROM history),
test_pairs AS (SELECT customer_id, stock_code FROM positives WHERE split_name = 'test'),
test_customers AS (SELECT customer_id, count(*) AS positives FROM test_pairs GROUP BY ALL),
train_items AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, stock_code)::INT AS cand_rank, stock_code,
        count(*) AS train_purchases
    FROM log WHERE split_name = 'train' GROUP BY stock_code),
candidates AS (FROM train_items WHERE cand_rank <= 1000),
matrix AS (
    SELECT customer_id, stock_code, cand_rank, count(*) AS purchases
    FROM history JOIN candidates USING (stock_code) GROUP BY ALL)"""

STUDY = f"""
purchases AS ({INGEST_INVOICES}),
cutoffs AS (SELECT quantile_cont(invoice_date, 0.70) AS t1, quantile_cont(invoice_date, 0.85) AS t2 FROM purchases),
log AS (
    SELECT purchases.*, CASE WHEN invoice_date < t1 THEN 'train' WHEN invoice_date < t2 THEN 'validation'
        ELSE 'test' END AS split_name
    FROM purchases, cutoffs),
{WINDOWED_LOG}"""
