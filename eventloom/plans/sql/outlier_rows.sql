-- Revenue days with any column over three sample deviations from its mean.
WITH s AS (SELECT avg(CAST(total_revenue AS DOUBLE)) AS m_total_revenue, stddev_samp(CAST(total_revenue AS DOUBLE)) AS s_total_revenue, avg(CAST(mrr AS DOUBLE)) AS m_mrr, stddev_samp(CAST(mrr AS DOUBLE)) AS s_mrr, avg(CAST(dau AS DOUBLE)) AS m_dau, stddev_samp(CAST(dau AS DOUBLE)) AS s_dau, avg(CAST(session_count AS DOUBLE)) AS m_session_count, stddev_samp(CAST(session_count AS DOUBLE)) AS s_session_count, avg(CAST(transaction_count AS DOUBLE)) AS m_transaction_count, stddev_samp(CAST(transaction_count AS DOUBLE)) AS s_transaction_count, avg(CAST(subscription_count AS DOUBLE)) AS m_subscription_count, stddev_samp(CAST(subscription_count AS DOUBLE)) AS s_subscription_count, avg(CAST(refund_count AS DOUBLE)) AS m_refund_count, stddev_samp(CAST(refund_count AS DOUBLE)) AS s_refund_count, avg(CAST(avg_churn_risk AS DOUBLE)) AS m_avg_churn_risk, stddev_samp(CAST(avg_churn_risk AS DOUBLE)) AS s_avg_churn_risk, avg(CAST(high_risk_user_count AS DOUBLE)) AS m_high_risk_user_count, stddev_samp(CAST(high_risk_user_count AS DOUBLE)) AS s_high_risk_user_count FROM revenue_days),
z AS (SELECT project_id, date, CASE WHEN s_total_revenue > 0 THEN abs(CAST(total_revenue AS DOUBLE) - m_total_revenue) / s_total_revenue END AS z_total_revenue, CASE WHEN s_mrr > 0 THEN abs(CAST(mrr AS DOUBLE) - m_mrr) / s_mrr END AS z_mrr, CASE WHEN s_dau > 0 THEN abs(CAST(dau AS DOUBLE) - m_dau) / s_dau END AS z_dau, CASE WHEN s_session_count > 0 THEN abs(CAST(session_count AS DOUBLE) - m_session_count) / s_session_count END AS z_session_count, CASE WHEN s_transaction_count > 0 THEN abs(CAST(transaction_count AS DOUBLE) - m_transaction_count) / s_transaction_count END AS z_transaction_count, CASE WHEN s_subscription_count > 0 THEN abs(CAST(subscription_count AS DOUBLE) - m_subscription_count) / s_subscription_count END AS z_subscription_count, CASE WHEN s_refund_count > 0 THEN abs(CAST(refund_count AS DOUBLE) - m_refund_count) / s_refund_count END AS z_refund_count, CASE WHEN s_avg_churn_risk > 0 THEN abs(CAST(avg_churn_risk AS DOUBLE) - m_avg_churn_risk) / s_avg_churn_risk END AS z_avg_churn_risk, CASE WHEN s_high_risk_user_count > 0 THEN abs(CAST(high_risk_user_count AS DOUBLE) - m_high_risk_user_count) / s_high_risk_user_count END AS z_high_risk_user_count FROM revenue_days, s)
SELECT project_id, date, list_filter([CASE WHEN z_total_revenue > 3 THEN 'total_revenue' END, CASE WHEN z_mrr > 3 THEN 'mrr' END, CASE WHEN z_dau > 3 THEN 'dau' END, CASE WHEN z_session_count > 3 THEN 'session_count' END, CASE WHEN z_transaction_count > 3 THEN 'transaction_count' END, CASE WHEN z_subscription_count > 3 THEN 'subscription_count' END, CASE WHEN z_refund_count > 3 THEN 'refund_count' END, CASE WHEN z_avg_churn_risk > 3 THEN 'avg_churn_risk' END, CASE WHEN z_high_risk_user_count > 3 THEN 'high_risk_user_count' END], lambda x: x IS NOT NULL) AS outlier_columns,
  greatest(z_total_revenue, z_mrr, z_dau, z_session_count, z_transaction_count, z_subscription_count, z_refund_count, z_avg_churn_risk, z_high_risk_user_count) AS max_z
FROM z WHERE len(list_filter([CASE WHEN z_total_revenue > 3 THEN 'total_revenue' END, CASE WHEN z_mrr > 3 THEN 'mrr' END, CASE WHEN z_dau > 3 THEN 'dau' END, CASE WHEN z_session_count > 3 THEN 'session_count' END, CASE WHEN z_transaction_count > 3 THEN 'transaction_count' END, CASE WHEN z_subscription_count > 3 THEN 'subscription_count' END, CASE WHEN z_refund_count > 3 THEN 'refund_count' END, CASE WHEN z_avg_churn_risk > 3 THEN 'avg_churn_risk' END, CASE WHEN z_high_risk_user_count > 3 THEN 'high_risk_user_count' END], lambda x: x IS NOT NULL)) > 0
