-- Players reachable from each other through shared sessions.
WITH RECURSIVE links AS (
  SELECT DISTINCT a.player_id AS one, b.player_id AS other FROM raw_session_events a JOIN raw_session_events b USING (session_id)
  WHERE a.player_id <> b.player_id
),
reached AS (
  SELECT one AS player_id, one AS other FROM links
  UNION
  SELECT r.player_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT player_id, min(other) AS group_id, count(*) AS accounts FROM reached GROUP BY 1
