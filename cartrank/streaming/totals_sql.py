"""DuckDB reference queries for the running totals after all input is processed."""

from cartrank.plans.ingestion_sql import INGEST_INVOICES, INGEST_VISITOR_EVENTS
from cartrank.plans.reports_sql import TRADING_WEEKS

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, count(DISTINCT invoice_no) AS cust_txns, count(DISTINCT stock_code) AS cust_items,
    sum(quantity)::BIGINT AS cust_qty, sum(amount) AS cust_spend, min(invoice_date) AS first_purchase,
    max(invoice_date) AS last_purchase
FROM ({INGEST_INVOICES}) GROUP BY customer_id"""

STREAM_WEEKLY_VOLUME = TRADING_WEEKS

STREAM_VISITOR_POPULARITY = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, itemid::VARCHAR)::INT AS cand_rank, itemid::VARCHAR AS item_id,
    count(*) AS interactions, max(event_time) AS last_event_time
FROM ({INGEST_VISITOR_EVENTS}) GROUP BY itemid QUALIFY cand_rank <= 1000"""
