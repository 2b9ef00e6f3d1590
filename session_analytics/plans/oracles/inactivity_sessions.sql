-- Sessions rebuilt per player, split where the gap exceeds thirty minutes.
WITH o AS (
  SELECT player_id, session_id, event_time,
         CASE WHEN event_time - lag(event_time) OVER (PARTITION BY player_id ORDER BY event_time)
                   <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM raw_session_events
),
n AS (
  SELECT *, sum(opens) OVER (PARTITION BY player_id ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM o
)
SELECT player_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(DISTINCT session_id) AS labelled_sessions
FROM n GROUP BY player_id, s
