-- Runs of consecutive active days per player.
WITH pd AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM raw_session_events
),
isl AS (
  SELECT player_id, event_date,
         event_date - CAST(row_number() OVER (PARTITION BY player_id ORDER BY event_date) AS INTEGER) AS grp
  FROM pd
)
SELECT player_id, min(event_date) AS streak_start, max(event_date) AS streak_end,
       CAST(count(*) AS INTEGER) AS days
FROM isl GROUP BY player_id, grp
