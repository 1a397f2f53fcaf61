-- Mean cohort retention per period, percent to 1 dp.
WITH ud AS (SELECT DISTINCT project_id, user_id, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM event_log),
c AS (SELECT u.*, p.period, u.date + p.period AS target FROM ud u, (VALUES (1), (7), (30)) p(period)
      WHERE u.date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'),
r AS (SELECT c.project_id, c.date, c.period,
        round(count(l.user_id) FILTER (WHERE c.target <= DATE '2024-06-30') / count(*), 4) AS rate
      FROM c LEFT JOIN ud l ON l.project_id = c.project_id AND l.user_id = c.user_id AND l.date = c.target
      GROUP BY ALL)
SELECT project_id, CAST(period AS INTEGER) AS period, CAST(count(*) AS BIGINT) AS cohorts, round(avg(rate) * 100, 1) AS avg_pct
FROM r GROUP BY ALL
