"""DuckDB SQL queries that evaluate the deterministic recommenders."""

from cartrank.plans.recommenders_sql import RANKINGS

# Requires the ``models`` and ``lists`` CTEs; ``lists`` holds the ranked items per model and test customer.
CUSTOMER_METRICS = """
hits AS (
    SELECT *, row_number() OVER (PARTITION BY model, customer_id ORDER BY rec_rank) AS hit_no
    FROM lists SEMI JOIN test_pairs USING (customer_id, stock_code)),
metrics AS (
    SELECT asked.model, k, asked.customer_id, positives, count(rec_rank) AS hits,
        count(rec_rank) / k AS precision_at_k, count(rec_rank) / positives AS recall_at_k,
        (count(rec_rank) > 0)::DOUBLE AS hit_rate_at_k,
        coalesce(sum(hit_no / rec_rank), 0) / least(positives, k) AS ap_at_k,
        coalesce(sum(1 / log2(rec_rank + 1)), 0)
            / list_sum(list_transform(range(least(positives, k)), lambda place: 1 / log2(place + 2))) AS ndcg_at_k
    FROM (SELECT *, unnest([5, 10, 20]) AS k FROM test_customers, models) asked
    LEFT JOIN hits ON hits.model = asked.model AND hits.customer_id = asked.customer_id AND rec_rank <= k
    GROUP BY asked.model, k, asked.customer_id, positives)"""

_EVALUATION_CTES = f"""
{RANKINGS},
models(model) AS (VALUES ('popularity'), ('popularity_unseen'), ('item_cf')),
rankings AS (
    SELECT 'popularity' AS model, * FROM popularity UNION ALL SELECT 'popularity_unseen', * FROM popularity_unseen
    UNION ALL SELECT 'item_cf', * EXCLUDE (is_fallback) FROM item_cf),
lists AS (FROM rankings WHERE rec_rank <= 20),
{CUSTOMER_METRICS},
exposures AS (
    SELECT model, stock_code, count(*) FILTER (rec_rank <= 10) AS exposure, min(rec_rank) AS best_rank
    FROM (FROM models, candidates) LEFT JOIN lists USING (model, stock_code) GROUP BY ALL),
history_sizes AS (
    SELECT customer_id, count(stock_code) AS history_items
    FROM test_customers LEFT JOIN seen USING (customer_id) GROUP BY ALL)"""

CUSTOMER_RANKING_METRICS = f"WITH {_EVALUATION_CTES} FROM metrics"

K_SENSITIVITY = f"""
WITH {_EVALUATION_CTES}
SELECT model, k, count(*) AS customers, avg(precision_at_k) AS precision_at_k, avg(recall_at_k) AS recall_at_k,
    avg(hit_rate_at_k) AS hit_rate_at_k, avg(ap_at_k) AS map_at_k, avg(ndcg_at_k) AS ndcg_at_k
FROM metrics GROUP BY ALL"""

CATALOG_CONCENTRATION = f"""
WITH {_EVALUATION_CTES}
SELECT model, count(*) AS candidates, count(*) FILTER (best_rank <= 5) / count(*) AS coverage_5,
    count(*) FILTER (best_rank <= 10) / count(*) AS coverage_10, count(best_rank) / count(*) AS coverage_20,
    coalesce((2 * sum(place * exposure) - (count(*) + 1) * sum(exposure)) / nullif(count(*) * sum(exposure), 0), 0)
        AS gini_10
FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY exposure) AS place FROM exposures) GROUP BY ALL"""

EXPOSURE_LORENZ_CURVE = f"""
WITH {_EVALUATION_CTES}
SELECT model, (row_number() OVER rising)::INT AS point_no, stock_code, exposure,
    100 * percent_rank() OVER rising AS item_pct,
    100 * sum(exposure) OVER rising / sum(exposure) OVER (PARTITION BY model) AS exposure_pct
FROM exposures WHERE exposure > 0 WINDOW rising AS (PARTITION BY model ORDER BY exposure, stock_code)"""

PAIR_AUC_METRICS = f"""
WITH {_EVALUATION_CTES},
labeled AS (
    SELECT model, score, (test_pairs.stock_code IS NOT NULL)::INT AS label
    FROM rankings LEFT JOIN test_pairs USING (customer_id, stock_code) WHERE model <> 'popularity_unseen'),
placed AS (
    SELECT *, avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS precision_here,
        rank() OVER (PARTITION BY model ORDER BY score) + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS midrank
    FROM labeled)
SELECT model, count(*) AS pairs, sum(label)::BIGINT AS positives,
    coalesce((sum(midrank * label) - positives * (positives + 1) / 2) / nullif(positives * (pairs - positives), 0), 0.5)
        AS roc_auc,
    coalesce(avg(precision_here) FILTER (label = 1), 0) AS pr_auc
FROM placed GROUP BY model"""

METRICS_BY_HISTORY_SIZE = f"""
WITH {_EVALUATION_CTES}
SELECT model, CASE WHEN history_items = 0 THEN 'cold' WHEN history_items <= 3 THEN 'sparse'
        WHEN history_items <= 9 THEN 'light' ELSE 'established' END AS segment,
    count(*) AS customers, avg(precision_at_k) AS precision_10, avg(recall_at_k) AS recall_10,
    avg(hit_rate_at_k) AS hit_rate_10, avg(ndcg_at_k) AS ndcg_10
FROM metrics JOIN history_sizes USING (customer_id) WHERE k = 10 GROUP BY ALL"""

REPEAT_VERSUS_DISCOVERY = f"""
WITH {_EVALUATION_CTES},
pairs AS (
    SELECT model, customer_id, stock_code, rec_rank, is_bought
    FROM (FROM lists WHERE rec_rank <= 10)
    FULL JOIN (SELECT *, true AS is_bought FROM models, test_pairs) USING (model, customer_id, stock_code)),
kinds AS (
    SELECT pairs.*, if(seen.stock_code IS NULL, 'discovery', 'repeat') AS kind
    FROM pairs LEFT JOIN seen USING (customer_id, stock_code))
SELECT model, kind, count(rec_rank) AS recommended, count(is_bought) AS positives,
    count(rec_rank) FILTER (is_bought) AS hits, hits / nullif(recommended, 0) AS pooled_precision,
    hits / nullif(positives, 0) AS pooled_recall
FROM (SELECT model, unnest(['repeat', 'discovery']) AS kind FROM models) LEFT JOIN kinds USING (model, kind)
GROUP BY model, kind"""

FIVE_CASE_AUDIT = f"""
WITH {_EVALUATION_CTES},
compared AS (
    SELECT customer_id, history_items AS h, max(metrics.hits) FILTER (model = 'item_cf') AS m,
        max(metrics.hits) FILTER (model = 'popularity') AS p
    FROM metrics JOIN history_sizes USING (customer_id) WHERE k = 5 GROUP BY ALL),
cases AS (
    SELECT case_no, coalesce(
        min(customer_id) FILTER ([h >= 10 AND m >= 2, p > m, m > p, h BETWEEN 1 AND 3, m = 0 AND h >= 5][case_no]),
        list(customer_id ORDER BY customer_id)[case_no], max(customer_id)) AS customer_id
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS case_no FROM compared) GROUP BY case_no),
futures AS (
    SELECT customer_id, list(stock_code ORDER BY since, stock_code) AS items
    FROM (SELECT customer_id, stock_code, min(invoice_date) AS since FROM log WHERE split_name = 'test' GROUP BY ALL)
    GROUP BY ALL),
tops AS (
    SELECT customer_id, string_agg(stock_code, ', ' ORDER BY rec_rank) AS top_five,
        coalesce(string_agg(test_pairs.stock_code, ', ' ORDER BY rec_rank), '0 hits') AS hits
    FROM item_cf LEFT JOIN test_pairs USING (customer_id, stock_code) WHERE rec_rank <= 5 GROUP BY ALL)
SELECT case_no, customer_id, history_items,
    array_to_string(items[:3], ', ') || if(len(items) > 3, ' (+' || len(items) - 3 || ' more)', '') AS future_items,
    top_five, tops.hits
FROM cases JOIN history_sizes USING (customer_id) JOIN futures USING (customer_id) JOIN tops USING (customer_id)"""
