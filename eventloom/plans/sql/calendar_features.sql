-- Calendar fields of each event time in UTC.
WITH e AS (SELECT DISTINCT event_id, timezone('UTC', timestamp) AS ts FROM event_log)
SELECT event_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
  CAST(day(ts) AS INTEGER) AS day_of_month, CAST(month(ts) AS INTEGER) AS month,
  isodow(ts) >= 6 AS is_weekend, hour(ts) BETWEEN 9 AND 17 AS is_business_hours
FROM e
