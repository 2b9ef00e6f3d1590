-- Longest run per player (earliest on ties) and the number of runs.
WITH pd AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM raw_session_events
),
isl AS (
  SELECT player_id, event_date,
         event_date - CAST(row_number() OVER (PARTITION BY player_id ORDER BY event_date) AS INTEGER) AS grp
  FROM pd
),
st AS (
  SELECT player_id, min(event_date) AS streak_start, count(*) AS days FROM isl GROUP BY player_id, grp
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY days DESC, streak_start) AS rn,
         count(*) OVER (PARTITION BY player_id) AS streaks
  FROM st
)
SELECT player_id, CAST(days AS INTEGER) AS longest_days, streak_start, CAST(streaks AS INTEGER) AS streaks
FROM ranked WHERE rn = 1
