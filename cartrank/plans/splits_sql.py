"""DuckDB SQL versions of the experiment setup queries."""

from cartrank.plans.study_sql import STUDY

SPLIT_MANIFEST = f"""
WITH {STUDY}
SELECT split_name, t1 AS cutoff_t1, t2 AS cutoff_t2, count(invoice_no) AS purchases,
    min(invoice_date) AS first_time, max(invoice_date) AS last_time,
    count(DISTINCT customer_id) AS customers, count(DISTINCT stock_code) AS items
FROM (SELECT *, unnest(['train', 'validation', 'test']) AS split_name FROM cutoffs)
LEFT JOIN log USING (split_name) GROUP BY ALL"""

CANDIDATE_UNIVERSE = f"WITH {STUDY} FROM candidates"

_RECALL_BY_SIZE = f"""
WITH {STUDY},
sizes AS (
    SELECT top_n, unnest(['validation', 'test']) AS split_name,
        least(top_n, (SELECT count(*) FROM train_items)) AS candidates
    FROM (VALUES (500), (1000), (2000)) tops(top_n)),
reach AS (
    SELECT top_n, split_name, customer_id, count(*) AS wanted, count(*) FILTER (cand_rank <= top_n) AS reached
    FROM sizes JOIN positives USING (split_name) LEFT JOIN train_items USING (stock_code) GROUP BY ALL)
SELECT top_n, split_name, count(customer_id) AS customers, coalesce(sum(wanted), 0)::BIGINT AS positives,
    coalesce(sum(reached), 0)::BIGINT AS retrievable, coalesce(sum(wanted - reached), 0)::BIGINT AS excluded,
    coalesce(sum(reached) / sum(wanted), 0) AS aggregate_recall,
    coalesce(avg(reached / wanted), 0) AS mean_customer_recall,
    count(*) FILTER (reached = wanted) AS fully_representable,
    coalesce(100 * avg((reached = wanted)::INT), 0) AS fully_representable_pct, candidates
FROM sizes LEFT JOIN reach USING (top_n, split_name) GROUP BY ALL"""

CANDIDATE_RECALL_AUDIT = (
    f"SELECT * EXCLUDE (top_n) FROM ({_RECALL_BY_SIZE}) WHERE top_n = 1000"
)

CANDIDATE_RECALL_BY_SIZE = f"""
SELECT top_n, split_name, candidates, positives, retrievable, aggregate_recall, mean_customer_recall,
    fully_representable_pct
FROM ({_RECALL_BY_SIZE})"""

CUSTOMER_ITEM_SETS = f"""
WITH {STUDY}
SELECT split_name, customer_id, list(DISTINCT stock_code ORDER BY stock_code) AS stock_codes,
    count(DISTINCT stock_code) AS item_count,
    row_number() OVER (PARTITION BY customer_id ORDER BY min(invoice_date)) > 1 AS is_warm
FROM log GROUP BY split_name, customer_id"""

EVALUATION_COHORTS = f"""
WITH {STUDY},
starts AS (SELECT split_name, customer_id, min(invoice_date) AS since FROM log GROUP BY ALL),
eligible AS (
    SELECT 'train' AS cohort, 1500 AS size, customer_id, since FROM starts WHERE split_name = 'train'
    UNION ALL SELECT 'validation', 500, customer_id, since FROM starts WHERE split_name = 'validation'
        AND customer_id IN (SELECT customer_id FROM starts WHERE split_name = 'train')
    UNION ALL SELECT 'test', 500, customer_id, NULL FROM test_customers
    UNION ALL SELECT 'dashboard', 50, customer_id, since FROM starts WHERE split_name = 'test'
        AND customer_id IN (SELECT customer_id FROM history))
SELECT cohort, row_number() OVER (PARTITION BY cohort ORDER BY since, customer_id)::INT AS cohort_rank, customer_id
FROM eligible QUALIFY cohort_rank <= size"""

ACTIVE_CORE_FILTER = f"""
WITH RECURSIVE {STUDY},
peeled AS (
    SELECT 0 AS step, true AS shrank, customer_id, stock_code, invoice_no FROM log WHERE split_name = 'train'
    UNION ALL
    SELECT step + 1, NOT bool_and(is_active) OVER (), customer_id, stock_code, invoice_no
    FROM (
        SELECT *, count(DISTINCT invoice_no) OVER (PARTITION BY customer_id) >= 2
            AND count(DISTINCT customer_id) OVER (PARTITION BY stock_code) >= 5 AS is_active
        FROM peeled WHERE shrank)
    QUALIFY is_active)
SELECT customer_id, stock_code, count(*) AS purchases, count(DISTINCT invoice_no) AS invoices
FROM peeled WHERE NOT shrank GROUP BY ALL"""

CLASS_BALANCE = f"""
WITH {STUDY},
quotas(split_name, quota) AS (VALUES ('train', 30), ('validation', 30), ('test', 50)),
covered AS (
    SELECT split_name, customer_id, count(cand_rank) AS ones,
        least(quota, (SELECT count(*) FROM candidates) - ones) AS zeros
    FROM positives JOIN quotas USING (split_name) LEFT JOIN candidates USING (stock_code)
    WHERE split_name <> 'validation' OR customer_id IN (SELECT customer_id FROM log WHERE split_name = 'train')
    GROUP BY split_name, customer_id, quota)
SELECT split_name, count(customer_id) AS customers, coalesce(sum(ones), 0)::BIGINT AS positive_pairs,
    coalesce(sum(zeros), 0)::BIGINT AS negative_pairs, sum(ones) / nullif(sum(ones + zeros), 0) AS positive_ratio
FROM quotas LEFT JOIN covered USING (split_name) GROUP BY ALL"""
