"""DuckDB SQL queries that replicate the study across datasets."""

from cartrank.plans import ingestion_sql
from cartrank.plans.evaluation_sql import CUSTOMER_METRICS
from cartrank.plans.recommenders_sql import ITEM_CF
from cartrank.plans.study_sql import WINDOWED_LOG

# Per dataset: expressions for the user, item, time and head sample sort key, and the query for the cleaned table.
_INVOICE_INTERACTION_COLUMNS = "customer_id, stock_code, epoch_us(invoice_date), (invoice_date, customer_id, stock_code)"
_INTERACTIONS = {
    "D1": (_INVOICE_INTERACTION_COLUMNS, ingestion_sql.INGEST_INVOICES),
    "D2": (
        "visitorid::VARCHAR, itemid::VARCHAR, epoch_us(event_time), (event_time, visitorid::VARCHAR, itemid::VARCHAR)",
        ingestion_sql.INGEST_VISITOR_EVENTS,
    ),
    "D3": (
        "user_id::VARCHAR, product_id::VARCHAR, order_number::BIGINT, (order_id, product_id::VARCHAR)",
        ingestion_sql.INGEST_GROCERY_ORDERS,
    ),
    "D4": (_INVOICE_INTERACTION_COLUMNS, ingestion_sql.INGEST_LEDGER_SHEETS),
}

_STUDY = f"""
cutoffs AS (SELECT quantile_cont(time_value, 0.70) AS t1, quantile_cont(time_value, 0.85) AS t2 FROM interactions),
log AS (
    SELECT interactions.*, CASE WHEN time_value < t1 THEN 'train' WHEN time_value < t2 THEN 'validation'
        ELSE 'test' END AS split_name
    FROM interactions, cutoffs),
{WINDOWED_LOG},
item_rows AS (SELECT stock_code, cand_rank, sum(purchases)::BIGINT AS item_freq FROM matrix GROUP BY ALL),
{ITEM_CF},
models(model) AS (VALUES ('item_cf')),
lists AS (SELECT 'item_cf' AS model, * FROM item_cf WHERE rec_rank <= 20),
{CUSTOMER_METRICS}"""


def _union_across_datasets(query: str) -> str:
    return " UNION ALL ".join(
        f"""(WITH interactions(customer_id, stock_code, time_value, place) AS (SELECT {columns} FROM ({source_sql})),
        {_STUDY} SELECT '{dataset_id}' AS dataset_id, * FROM ({query}))"""
        for dataset_id, (columns, source_sql) in _INTERACTIONS.items()
    )


REPLICATION_SPLITS = _union_across_datasets("""
SELECT split_name, t1 AS cutoff_t1, t2 AS cutoff_t2, count(time_value) AS interactions,
    count(DISTINCT customer_id) AS users, count(DISTINCT stock_code) AS items
FROM (SELECT *, unnest(['train', 'validation', 'test']) AS split_name FROM cutoffs)
LEFT JOIN log USING (split_name) GROUP BY ALL""")

REPLICATION_CANDIDATE_RECALL = _union_across_datasets("""
SELECT (SELECT count(*) FROM candidates) AS candidates, count(*) AS test_users,
    coalesce(sum(wanted), 0)::BIGINT AS positives, coalesce(sum(reached), 0)::BIGINT AS retrievable,
    coalesce(sum(reached) / sum(wanted), 0) AS aggregate_recall,
    coalesce(100 * avg((reached = wanted)::INT), 0) AS fully_representable_pct
FROM (SELECT count(*) AS wanted, count(cand_rank) AS reached
    FROM test_pairs LEFT JOIN candidates USING (stock_code) GROUP BY customer_id)""")

REPLICATION_POPULARITY = _union_across_datasets(
    """
SELECT customer_id AS user_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY item_freq DESC, cand_rank)::INT AS rec_rank,
    stock_code AS item_id, item_freq AS score
FROM (FROM test_customers, item_rows) ANTI JOIN seen USING (customer_id, stock_code) QUALIFY rec_rank <= 10"""
)

REPLICATION_FEATURES = _union_across_datasets(
    """
SELECT customer_id AS user_id, stock_code AS item_id,
    (SELECT count(*) FROM seen WHERE seen.customer_id = test_pairs.customer_id) AS cust_freq, item_freq,
    coalesce(purchases, 0) AS pair_prior_count
FROM test_pairs JOIN item_rows USING (stock_code) LEFT JOIN matrix USING (customer_id, stock_code)"""
)

REPLICATION_HEAD_SAMPLE = _union_across_datasets("""
SELECT row_number() OVER (ORDER BY place)::INT AS sample_no, customer_id AS user_id, stock_code AS item_id, time_value
FROM interactions QUALIFY sample_no <= 400000""")

CROSS_DATASET_ITEM_CF = _union_across_datasets("""
SELECT k, count(customer_id) AS test_users,
    count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM matrix)) AS fallback_users,
    avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k, avg(hit_rate_at_k) AS hit_rate_at_k,
    avg(ndcg_at_k) AS ndcg_at_k
FROM (VALUES (5), (10)) depths(k) LEFT JOIN metrics USING (k) GROUP BY k""")
