-- Per ISO week: active players and those active again the following week.
WITH pw AS (
  SELECT DISTINCT player_id, CAST(date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS week_start
  FROM raw_session_events WHERE player_id IS NOT NULL
)
SELECT a.week_start, count(*) AS active_players, CAST(count(b.player_id) AS BIGINT) AS returned_players,
       count(b.player_id) / count(*) AS retention_rate
FROM pw a LEFT JOIN pw b ON a.player_id = b.player_id AND b.week_start = a.week_start + 7
GROUP BY 1
