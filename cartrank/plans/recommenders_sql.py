"""DuckDB SQL queries for the deterministic recommenders, scoring every customer-candidate pair by brute force."""

from cartrank.plans.study_sql import STUDY

ITEM_CF = """
lengths AS (SELECT stock_code, sqrt(sum(purchases * purchases)) AS length FROM matrix GROUP BY ALL),
cells AS (FROM matrix JOIN lengths USING (stock_code)),
similarities AS (
    SELECT a.stock_code AS item_a, b.stock_code AS item_b, count(*) AS common_buyers,
        sum(a.purchases * b.purchases) / any_value(a.length * b.length) AS similarity
    FROM cells a JOIN cells b USING (customer_id) WHERE item_a <> item_b GROUP BY ALL),
summed AS (
    SELECT customer_id, item_b AS stock_code, round(sum(similarity), 9) AS score
    FROM matrix SEMI JOIN test_customers USING (customer_id) JOIN similarities ON item_a = matrix.stock_code
    GROUP BY customer_id, item_b),
item_cf AS (
    SELECT customer_id,
        row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(summed.score, 0) DESC, cand_rank)::INT
            AS rec_rank,
        stock_code, coalesce(summed.score, 0) AS score,
        customer_id NOT IN (SELECT customer_id FROM matrix) AS is_fallback
    FROM (FROM test_customers, candidates) LEFT JOIN summed USING (customer_id, stock_code))"""

RANKINGS = f"""
{STUDY},
item_invoices AS (SELECT stock_code, count(DISTINCT invoice_no) AS invoices FROM history GROUP BY ALL),
popularity AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY invoices DESC, cand_rank)::INT AS rec_rank,
        stock_code, invoices AS score
    FROM test_customers, (FROM candidates JOIN item_invoices USING (stock_code))),
popularity_unseen AS (
    SELECT * REPLACE (row_number() OVER (PARTITION BY customer_id ORDER BY rec_rank)::INT AS rec_rank)
    FROM popularity ANTI JOIN seen USING (customer_id, stock_code)),
{ITEM_CF}"""

POPULARITY_RANKING = f"""
WITH {RANKINGS}
SELECT *, row_number() OVER (ORDER BY invoices DESC, stock_code) AS popularity_position FROM item_invoices"""

POPULARITY_TOPK = f"WITH {RANKINGS} FROM popularity WHERE rec_rank <= 20"

POPULARITY_TOPK_UNSEEN = f"WITH {RANKINGS} FROM popularity_unseen WHERE rec_rank <= 20"

ITEM_SIMILARITY = f"WITH {RANKINGS} FROM similarities WHERE item_a < item_b"

ITEM_CF_TOPK = f"WITH {RANKINGS} FROM item_cf WHERE rec_rank <= 20"
