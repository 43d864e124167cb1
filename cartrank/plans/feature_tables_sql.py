"""DuckDB SQL queries that build the feature tables."""

from cartrank.operators.features import FEATURE_GROUPS
from cartrank.plans.study_sql import STUDY

FEATURE_TABLES = f"""
{STUDY},
moments AS (SELECT 't1' AS cutoff_name, t1 AS cutoff FROM cutoffs UNION ALL SELECT 't2', t2 FROM cutoffs),
known AS (
    SELECT *, (epoch_us(cutoff) - epoch_us(invoice_date)) / 86400e6 AS age
    FROM purchases JOIN moments ON invoice_date < cutoff),
customer_stats AS (
    SELECT cutoff_name, customer_id, count(DISTINCT invoice_no) AS cust_txns, count(DISTINCT stock_code) AS cust_items,
        sum(quantity)::BIGINT AS cust_qty, sum(amount) AS cust_spend, min(age) AS cust_recency_days,
        max(age) - min(age) AS cust_active_span_days, cust_qty / cust_txns AS cust_avg_basket_size,
        cust_spend / cust_qty AS cust_avg_item_price
    FROM known GROUP BY cutoff_name, customer_id),
pair_stats AS (
    SELECT cutoff_name, customer_id, stock_code, count(DISTINCT invoice_no) AS pair_purchases,
        sum(quantity)::BIGINT AS pair_qty, sum(amount) AS pair_spend, min(age) AS pair_days_since_last,
        (pair_purchases > 1)::INT AS pair_repeat_indicator, 1 AS pair_has_prior_purchase
    FROM known GROUP BY cutoff_name, customer_id, stock_code),
item_stats AS (
    SELECT cutoff_name, stock_code, count(DISTINCT invoice_no) AS item_txns,
        count(DISTINCT customer_id) AS item_buyers, sum(quantity)::BIGINT AS item_qty, sum(amount) AS item_spend,
        avg(unit_price) AS item_avg_price, min(age) AS item_recency_days, max(age) - min(age) AS item_active_span_days,
        count(DISTINCT customer_id) FILTER (pair_purchases > 1) / item_buyers AS item_repeat_rate,
        dense_rank() OVER (PARTITION BY cutoff_name ORDER BY item_txns DESC) AS item_popularity_rank
    FROM known JOIN pair_stats USING (cutoff_name, customer_id, stock_code) GROUP BY cutoff_name, stock_code),
baskets AS (
    FROM (SELECT DISTINCT cutoff_name, invoice_no, stock_code,
        count(*) OVER (PARTITION BY cutoff_name, stock_code) AS item_rows FROM known)
    QUALIFY count(*) OVER (PARTITION BY cutoff_name, invoice_no) BETWEEN 2 AND 50),
links AS (
    SELECT cutoff_name, a.stock_code AS item_a, b.stock_code AS item_b, count(*) AS baskets,
        count(*) / sqrt(any_value(a.item_rows * b.item_rows)) AS affinity
    FROM baskets a JOIN baskets b USING (cutoff_name, invoice_no) WHERE item_a <> item_b GROUP BY ALL)"""

# Requires the ``wanted`` CTE: customer-item pairs with the ``cutoff_name`` at which to compute their features.
_MAX_AFFINITY_CTE = """
strongest AS (
    SELECT wanted.cutoff_name, wanted.customer_id, wanted.stock_code, max(affinity) AS pair_co_purchase_affinity
    FROM wanted JOIN pair_stats owned USING (cutoff_name, customer_id)
    JOIN links ON links.cutoff_name = wanted.cutoff_name AND item_a = wanted.stock_code AND item_b = owned.stock_code
    GROUP BY ALL)"""


def _zero_fill_sql(*columns: str) -> str:
    return ", ".join(f"coalesce({column}, 0)::DOUBLE AS {column}" for column in columns)


_WITH_FEATURES = f"""
    customer_id, stock_code,
    {_zero_fill_sql(*FEATURE_GROUPS["customer_rfm"], *FEATURE_GROUPS["item_popularity"])},
    {_zero_fill_sql("pair_purchases", "pair_qty", "pair_spend")},
    coalesce(pair_days_since_last, 999) AS pair_days_since_last,
    {_zero_fill_sql("pair_repeat_indicator", "pair_has_prior_purchase")},
    coalesce(pair_spend / greatest(cust_spend, 1e-5), 0) AS pair_spend_share,
    coalesce(pair_qty / greatest(cust_qty, 1e-5), 0) AS pair_qty_share,
    {_zero_fill_sql("pair_co_purchase_affinity")},
    (isodow(cutoff) - 1)::DOUBLE AS context_day_of_week, month(cutoff)::DOUBLE AS context_month,
    quarter(cutoff)::DOUBLE AS context_quarter
FROM wanted JOIN moments USING (cutoff_name)
LEFT JOIN customer_stats USING (cutoff_name, customer_id) LEFT JOIN item_stats USING (cutoff_name, stock_code)
LEFT JOIN pair_stats USING (cutoff_name, customer_id, stock_code)
LEFT JOIN strongest USING (cutoff_name, customer_id, stock_code)"""

_SCORING_GRID_CTE = "wanted AS (SELECT 't2' AS cutoff_name, customer_id, stock_code FROM test_customers, candidates)"

CUSTOMER_FEATURES = f"WITH {FEATURE_TABLES} FROM customer_stats"

ITEM_FEATURES = f"WITH {FEATURE_TABLES} FROM item_stats"

PAIR_FEATURES = f"WITH {FEATURE_TABLES} FROM pair_stats"

CO_PURCHASE_AFFINITY = f"""
WITH {FEATURE_TABLES} SELECT * EXCLUDE (cutoff_name) FROM links WHERE cutoff_name = 't2' AND item_a < item_b"""

PAIR_AFFINITY = f"WITH {FEATURE_TABLES}, {_SCORING_GRID_CTE}, {_MAX_AFFINITY_CTE} SELECT * EXCLUDE (cutoff_name) FROM strongest"

FEATURE_MATRIX = f"""
WITH {FEATURE_TABLES},
wanted AS (SELECT *, if(split_name = 'test', 't2', 't1') AS cutoff_name FROM positives WHERE split_name <> 'train'),
{_MAX_AFFINITY_CTE}
SELECT split_name, {_WITH_FEATURES}"""

SCORING_GRID_FEATURES = f"WITH {FEATURE_TABLES}, {_SCORING_GRID_CTE}, {_MAX_AFFINITY_CTE} SELECT {_WITH_FEATURES}"

INTERACTION_MATRIX = f"WITH {STUDY} FROM matrix"

REFRESH_PAIR_FEATURES = f"""
WITH {FEATURE_TABLES},
kinds AS (
    SELECT customer_id, stock_code, CASE WHEN count(*) = 2 THEN 'updated'
        WHEN min(split_name) = 'train' THEN 'aged' ELSE 'inserted' END AS change_kind
    FROM positives WHERE split_name <> 'test' GROUP BY ALL)
SELECT * EXCLUDE (cutoff_name, pair_has_prior_purchase)
FROM pair_stats JOIN kinds USING (customer_id, stock_code) WHERE cutoff_name = 't2'"""
