-- Back within seven days, and after how many.
WITH pd AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM raw_session_events
),
nx AS (
  SELECT player_id, event_date,
         lead(event_date) OVER (PARTITION BY player_id ORDER BY event_date) - event_date AS gap
  FROM pd
)
SELECT player_id, event_date,
       coalesce(gap <= 7, false) AS returned_within_7_days,
       CAST(CASE WHEN gap <= 7 THEN gap END AS INTEGER) AS days_to_return
FROM nx
