SELECT DISTINCT ON (store, project_id, date, item)
  store, project_id, date, item, batch_id, written_at, count, total_revenue, mrr, subscription_count, refund_count, dau
FROM rollup_log
ORDER BY store, project_id, date, item, batch_id DESC, written_at DESC
