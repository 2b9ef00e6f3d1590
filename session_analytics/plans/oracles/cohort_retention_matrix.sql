-- Cohorts by first active day, active counts at every offset up to the last day.
WITH pd AS (
  SELECT DISTINCT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
  FROM raw_session_events
),
cohort AS (SELECT player_id, min(event_date) AS cohort_date FROM pd GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_players FROM cohort GROUP BY 1),
last_day AS (SELECT max(event_date) AS d FROM pd),
grid AS (
  SELECT s.cohort_date, s.cohort_players, CAST(o.off AS INTEGER) AS day_offset
  FROM sizes s, last_day l, range(0, (l.d - s.cohort_date) + 1) o(off)
),
act AS (
  SELECT c.cohort_date, CAST(p.event_date - c.cohort_date AS INTEGER) AS day_offset, count(*) AS n
  FROM pd p JOIN cohort c USING (player_id)
  GROUP BY 1, 2
)
SELECT g.cohort_date, g.day_offset, g.cohort_players,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_players,
       coalesce(a.n, 0) / g.cohort_players AS retention_rate
FROM grid g LEFT JOIN act a USING (cohort_date, day_offset)
