-- Frequency codes fitted before 2024-06-01.
WITH ev AS (SELECT DISTINCT event_id, event_name, user_agent, CAST(timezone('UTC', timestamp) AS DATE) AS date FROM event_log),
fit AS (SELECT * FROM ev WHERE date < DATE '2024-06-01'),
en AS (SELECT event_name, row_number() OVER (ORDER BY count(*) DESC, event_name COLLATE "C") - 1 AS c FROM fit GROUP BY 1),
ua AS (SELECT user_agent, row_number() OVER (ORDER BY count(*) DESC, user_agent COLLATE "C") - 1 AS c FROM fit GROUP BY 1)
SELECT ev.event_id, CAST(coalesce(en.c, -1) AS INTEGER) AS event_name_code, CAST(coalesce(ua.c, -1) AS INTEGER) AS user_agent_code
FROM ev LEFT JOIN en USING (event_name) LEFT JOIN ua USING (user_agent)
