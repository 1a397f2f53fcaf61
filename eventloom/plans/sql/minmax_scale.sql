-- Revenue columns scaled to their fitted range.
WITH s AS (SELECT min(total_revenue) AS mn_total_revenue, max(total_revenue) AS mx_total_revenue, min(mrr) AS mn_mrr, max(mrr) AS mx_mrr, min(dau) AS mn_dau, max(dau) AS mx_dau, min(session_count) AS mn_session_count, max(session_count) AS mx_session_count, min(transaction_count) AS mn_transaction_count, max(transaction_count) AS mx_transaction_count FROM revenue_days)
SELECT project_id, date, CASE WHEN mx_total_revenue > mn_total_revenue THEN CAST(total_revenue - mn_total_revenue AS DOUBLE) / CAST(mx_total_revenue - mn_total_revenue AS DOUBLE) ELSE 0.0 END AS total_revenue, CASE WHEN mx_mrr > mn_mrr THEN CAST(mrr - mn_mrr AS DOUBLE) / CAST(mx_mrr - mn_mrr AS DOUBLE) ELSE 0.0 END AS mrr, CASE WHEN mx_dau > mn_dau THEN CAST(dau - mn_dau AS DOUBLE) / CAST(mx_dau - mn_dau AS DOUBLE) ELSE 0.0 END AS dau, CASE WHEN mx_session_count > mn_session_count THEN CAST(session_count - mn_session_count AS DOUBLE) / CAST(mx_session_count - mn_session_count AS DOUBLE) ELSE 0.0 END AS session_count, CASE WHEN mx_transaction_count > mn_transaction_count THEN CAST(transaction_count - mn_transaction_count AS DOUBLE) / CAST(mx_transaction_count - mn_transaction_count AS DOUBLE) ELSE 0.0 END AS transaction_count FROM revenue_days, s
