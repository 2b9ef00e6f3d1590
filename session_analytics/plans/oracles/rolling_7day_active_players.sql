-- Every calendar day: players that day and in the seven days ending that day.
WITH pd AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM raw_session_events
),
cal AS (
  SELECT CAST(d AS DATE) AS event_date
  FROM (SELECT min(event_date) lo, max(event_date) hi FROM pd) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) s(d)
)
SELECT c.event_date,
       CAST(count(DISTINCT CASE WHEN p.event_date = c.event_date THEN p.player_id END) AS BIGINT) AS daily_players,
       CAST(count(DISTINCT p.player_id) AS BIGINT) AS weekly_players
FROM cal c
LEFT JOIN pd p ON p.event_date BETWEEN c.event_date - 6 AND c.event_date
GROUP BY 1
