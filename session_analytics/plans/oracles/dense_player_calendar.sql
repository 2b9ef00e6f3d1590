-- Gap-free calendar per player, idle days as zero.
WITH ev AS (
  SELECT player_id, session_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM raw_session_events
),
per_day AS (
  SELECT player_id, event_date, count(*) AS events, count(DISTINCT session_id) AS sessions
  FROM ev GROUP BY 1, 2
),
spans AS (SELECT player_id, min(event_date) lo, max(event_date) hi FROM per_day GROUP BY 1),
grid AS (
  SELECT player_id, CAST(d AS DATE) AS event_date
  FROM spans, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) s(d)
)
SELECT g.player_id, g.event_date, p.events IS NOT NULL AS active,
       CAST(coalesce(p.events, 0) AS BIGINT) AS events, CAST(coalesce(p.sessions, 0) AS BIGINT) AS sessions
FROM grid g LEFT JOIN per_day p USING (player_id, event_date)
