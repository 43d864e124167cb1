"""DuckDB reference queries for the output of the purchase streams after all input is processed."""

from cartrank.plans.exports_sql import EXPORT_PURCHASES
from cartrank.plans.ingestion_sql import INGEST_INVOICES

STREAM_INGEST_INVOICES = INGEST_INVOICES

STREAM_INVOICE_FILE_UPSERT = EXPORT_PURCHASES
