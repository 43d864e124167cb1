"""DuckDB SQL queries that build the chart and dashboard tables."""

from cartrank.plans.feature_tables_sql import FEATURE_TABLES
from cartrank.plans.ingestion_sql import INGEST_INVOICES
from cartrank.plans.study_sql import STUDY

_FIRST_DESCRIPTION = """
first(description ORDER BY invoice_date, invoice_no, description) FILTER (description IS NOT NULL)"""

TRADING_WEEKS = f"""
SELECT date_trunc('week', invoice_date)::DATE + 6 AS week_ending, count(DISTINCT invoice_no) AS invoices,
    count(*) AS purchases
FROM ({INGEST_INVOICES}) GROUP BY ALL"""

WEEKLY_INVOICE_VOLUME = f"""
WITH weeks AS ({TRADING_WEEKS})
SELECT week_ending, coalesce(invoices, 0) AS invoices
FROM (SELECT unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY))::DATE AS week_ending
    FROM weeks)
LEFT JOIN weeks USING (week_ending)"""

TOP_ITEMS = f"""
WITH {STUDY}
SELECT row_number() OVER (ORDER BY count(DISTINCT invoice_no) DESC, stock_code, description)::INT AS item_rank,
    stock_code, description, count(DISTINCT invoice_no) AS invoices,
    stock_code || ' - ' || left(description, 25) AS chart_label
FROM log WHERE split_name = 'train' AND description IS NOT NULL GROUP BY stock_code, description
QUALIFY item_rank <= 15"""


def _histograms_sql(bins: int) -> str:
    return f"""
{FEATURE_TABLES},
train_customers AS (FROM customer_stats WHERE cutoff_name = 't1'),
measured AS (
    SELECT 'recency' AS measure, cust_recency_days AS v FROM train_customers
    UNION ALL SELECT 'frequency', log10(cust_txns) FROM train_customers
    UNION ALL SELECT 'monetary', log10(least(greatest(cust_spend, 1), 5000)) FROM train_customers),
spans AS (SELECT measure, min(v) AS low, max(v) - min(v) AS width FROM measured GROUP BY ALL),
placed AS (
    SELECT measure, v, if(width = 0, 0, least(floor({bins} * (v - low) / width + 1e-9), {bins - 1})) AS bin
    FROM measured JOIN spans USING (measure)),
edges AS (
    SELECT measure, bin, low + width * bin / {bins} AS lower, low + width * (bin + 1) / {bins} AS upper
    FROM (SELECT *, unnest(range({bins}))::INT AS bin FROM spans)),
histograms AS (
    SELECT measure, bin, if(measure = 'recency', lower, pow(10, lower)) AS bin_lower,
        if(measure = 'recency', upper, pow(10, upper)) AS bin_upper, count(v) AS customers
    FROM edges LEFT JOIN placed USING (measure, bin) GROUP BY ALL)"""


PURCHASE_FREQUENCY_HISTOGRAM = f"""
WITH {_histograms_sql(40)}
SELECT * EXCLUDE (measure)
FROM histograms, (SELECT avg(cust_txns) AS mean_invoices, median(cust_txns) AS median_invoices FROM train_customers)
WHERE measure = 'frequency'"""

RFM_HISTOGRAMS = f"WITH {_histograms_sql(30)} FROM histograms"

ITEM_DESCRIPTIONS = f"""
SELECT stock_code, coalesce(first(description ORDER BY invoice_date, invoice_no, description NULLS LAST),
    'No description available') AS description
FROM ({INGEST_INVOICES}) GROUP BY stock_code"""

CUSTOMER_PROFILES = f"""
WITH {STUDY}
SELECT customer_id, count(DISTINCT invoice_no) FILTER (split_name <> 'test') AS history_invoices,
    count(DISTINCT stock_code) FILTER (split_name <> 'test') AS history_items,
    coalesce(sum(amount) FILTER (split_name <> 'test'), 0) AS history_spend,
    count(DISTINCT stock_code) FILTER (split_name = 'test') AS future_items,
    history_items > 0 AND future_items > 0 AS is_selectable
FROM log GROUP BY customer_id"""

CUSTOMER_HISTORY_TOP = f"""
WITH {STUDY}
SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT invoice_no) DESC, stock_code)::INT AS item_rank,
    stock_code, {_FIRST_DESCRIPTION} AS description, count(DISTINCT invoice_no) AS invoices,
    sum(quantity)::BIGINT AS total_qty, sum(amount) AS total_spend
FROM history GROUP BY customer_id, stock_code QUALIFY item_rank <= 8"""

CUSTOMER_FUTURE_ITEMS = f"""
WITH {STUDY}
SELECT customer_id, stock_code, {_FIRST_DESCRIPTION} AS description, sum(quantity)::BIGINT AS total_qty
FROM log WHERE split_name = 'test' GROUP BY customer_id, stock_code"""

CUSTOMER_FIRST_PURCHASES = f"""
WITH {STUDY},
firsts AS (SELECT customer_id, stock_code, min(invoice_date) AS first_bought FROM history GROUP BY ALL)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY first_bought, stock_code)::INT AS item_no,
    stock_code, first_bought, description, item_no <= 5 AS in_report
FROM firsts JOIN ({ITEM_DESCRIPTIONS}) USING (stock_code)"""
