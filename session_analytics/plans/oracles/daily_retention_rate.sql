-- Per day: active players, those also active the next day, and the share.
WITH pd AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM raw_session_events
)
SELECT a.event_date,
       count(*) AS active_players,
       CAST(count(b.player_id) AS BIGINT) AS returned_players,
       count(b.player_id) / count(*) AS retention_rate
FROM pd a
LEFT JOIN pd b ON a.player_id = b.player_id AND b.event_date = a.event_date + 1
GROUP BY 1
