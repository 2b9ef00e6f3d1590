-- Per date, the most sessions open at one moment and the first such moment: each start and each midnight is tried.
WITH spans AS (SELECT session_id, min(event_time) AS f, max(event_time) AS l FROM raw_session_events GROUP BY 1),
reach AS (SELECT min(CAST(f AT TIME ZONE 'UTC' AS DATE)) AS low, max(CAST(l AT TIME ZONE 'UTC' AS DATE)) AS high FROM spans),
moments AS (
  SELECT DISTINCT f AS t FROM spans
  UNION SELECT CAST(unnest(generate_series(CAST(low AS TIMESTAMP), CAST(high AS TIMESTAMP), INTERVAL 1 DAY)) AS TIMESTAMPTZ) FROM reach
),
starts AS (SELECT f AS t, count(*) AS n FROM spans GROUP BY 1),
ends AS (SELECT l AS t, count(*) AS n FROM spans GROUP BY 1),
marks AS (
  SELECT t, 1 AS kind, n FROM starts UNION ALL SELECT t, 2, 0 FROM moments UNION ALL SELECT t, 3, -n FROM ends
),
running AS (SELECT t, kind, sum(n) OVER (ORDER BY t, kind ROWS UNBOUNDED PRECEDING) AS open FROM marks),
found AS (SELECT CAST(t AT TIME ZONE 'UTC' AS DATE) AS event_date, t, open FROM running WHERE kind = 2 AND open > 0)
SELECT event_date, CAST(open AS BIGINT) AS peak_sessions, t AS peak_time
FROM found QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY open DESC, t) = 1
