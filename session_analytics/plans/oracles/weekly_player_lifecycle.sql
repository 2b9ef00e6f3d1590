-- Per week from the first to the last: active players, split into new, kept and returned, and those lost since the week before.
WITH pw AS (
  SELECT DISTINCT player_id, CAST(date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS week
  FROM raw_session_events WHERE player_id IS NOT NULL AND event_time IS NOT NULL
), weeks AS (
  SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week_start FROM pw
), firsts AS (
  SELECT player_id, min(week) AS first_week FROM pw GROUP BY 1
), active AS (
  SELECT week AS week_start, player_id, first_week = week AS is_new,
         EXISTS (SELECT 1 FROM pw b WHERE b.player_id = pw.player_id AND b.week = pw.week - 7) AS is_kept
  FROM pw JOIN firsts USING (player_id)
), lost AS (
  SELECT week + 7 AS week_start, count(*) AS n FROM pw
  WHERE NOT EXISTS (SELECT 1 FROM pw b WHERE b.player_id = pw.player_id AND b.week = pw.week + 7) GROUP BY 1
)
SELECT week_start, count(player_id) AS active_players, count(*) FILTER (is_new) AS new_players, count(*) FILTER (is_kept) AS kept_players,
       count(*) FILTER (NOT is_new AND NOT is_kept) AS returned_players, CAST(coalesce(any_value(lost.n), 0) AS BIGINT) AS lost_players
FROM weeks LEFT JOIN active USING (week_start) LEFT JOIN lost USING (week_start)
GROUP BY 1
