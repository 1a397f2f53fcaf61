-- Column profile of revenue_days.
SELECT 'project_id' AS "column", 'bigint' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE project_id IS NULL) AS BIGINT) AS nulls, avg(CAST(project_id AS DOUBLE)) AS mean, stddev_samp(CAST(project_id AS DOUBLE)) AS std, min(CAST(project_id AS DOUBLE)) AS min, max(CAST(project_id AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'date' AS "column", 'date' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS nulls, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std, CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max FROM revenue_days
UNION ALL
SELECT 'total_revenue' AS "column", 'decimal(14,2)' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE total_revenue IS NULL) AS BIGINT) AS nulls, avg(CAST(total_revenue AS DOUBLE)) AS mean, stddev_samp(CAST(total_revenue AS DOUBLE)) AS std, min(CAST(total_revenue AS DOUBLE)) AS min, max(CAST(total_revenue AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'mrr' AS "column", 'decimal(14,2)' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE mrr IS NULL) AS BIGINT) AS nulls, avg(CAST(mrr AS DOUBLE)) AS mean, stddev_samp(CAST(mrr AS DOUBLE)) AS std, min(CAST(mrr AS DOUBLE)) AS min, max(CAST(mrr AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'dau' AS "column", 'bigint' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE dau IS NULL) AS BIGINT) AS nulls, avg(CAST(dau AS DOUBLE)) AS mean, stddev_samp(CAST(dau AS DOUBLE)) AS std, min(CAST(dau AS DOUBLE)) AS min, max(CAST(dau AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'session_count' AS "column", 'bigint' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE session_count IS NULL) AS BIGINT) AS nulls, avg(CAST(session_count AS DOUBLE)) AS mean, stddev_samp(CAST(session_count AS DOUBLE)) AS std, min(CAST(session_count AS DOUBLE)) AS min, max(CAST(session_count AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'transaction_count' AS "column", 'bigint' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE transaction_count IS NULL) AS BIGINT) AS nulls, avg(CAST(transaction_count AS DOUBLE)) AS mean, stddev_samp(CAST(transaction_count AS DOUBLE)) AS std, min(CAST(transaction_count AS DOUBLE)) AS min, max(CAST(transaction_count AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'subscription_count' AS "column", 'bigint' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE subscription_count IS NULL) AS BIGINT) AS nulls, avg(CAST(subscription_count AS DOUBLE)) AS mean, stddev_samp(CAST(subscription_count AS DOUBLE)) AS std, min(CAST(subscription_count AS DOUBLE)) AS min, max(CAST(subscription_count AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'refund_count' AS "column", 'bigint' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE refund_count IS NULL) AS BIGINT) AS nulls, avg(CAST(refund_count AS DOUBLE)) AS mean, stddev_samp(CAST(refund_count AS DOUBLE)) AS std, min(CAST(refund_count AS DOUBLE)) AS min, max(CAST(refund_count AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'avg_churn_risk' AS "column", 'double' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE avg_churn_risk IS NULL) AS BIGINT) AS nulls, avg(CAST(avg_churn_risk AS DOUBLE)) AS mean, stddev_samp(CAST(avg_churn_risk AS DOUBLE)) AS std, min(CAST(avg_churn_risk AS DOUBLE)) AS min, max(CAST(avg_churn_risk AS DOUBLE)) AS max FROM revenue_days
UNION ALL
SELECT 'high_risk_user_count' AS "column", 'bigint' AS type, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE high_risk_user_count IS NULL) AS BIGINT) AS nulls, avg(CAST(high_risk_user_count AS DOUBLE)) AS mean, stddev_samp(CAST(high_risk_user_count AS DOUBLE)) AS std, min(CAST(high_risk_user_count AS DOUBLE)) AS min, max(CAST(high_risk_user_count AS DOUBLE)) AS max FROM revenue_days
