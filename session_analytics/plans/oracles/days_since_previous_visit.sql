-- Previous active day and the gap, per player and active day.
WITH pd AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM raw_session_events
)
SELECT player_id, event_date,
       lag(event_date) OVER (PARTITION BY player_id ORDER BY event_date) AS previous_date,
       CAST(event_date - lag(event_date) OVER (PARTITION BY player_id ORDER BY event_date) AS INTEGER) AS gap_days
FROM pd
