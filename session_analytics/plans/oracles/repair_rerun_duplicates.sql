-- Player-days that lose events when copies under other ids are removed, before and after.
WITH ranked AS (
  SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
    row_number() OVER (PARTITION BY player_id, session_id, event_time, game_id, platform, currency, stake_amount, session_duration_seconds, is_deposit, deposit_amount ORDER BY event_id) = 1 AS stays
  FROM raw_session_events
)
SELECT player_id, event_date, count(*) FILTER (WHERE NOT stays) AS removed_events,
  sum(session_duration_seconds) / 60.0 AS minutes_before, sum(session_duration_seconds) FILTER (WHERE stays) / 60.0 AS minutes_after,
  avg(stake_amount) AS avg_stake_before, avg(stake_amount) FILTER (WHERE stays) AS avg_stake_after,
  sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0 END) AS deposit_total_before,
  sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0 END) FILTER (WHERE stays) AS deposit_total_after
FROM ranked GROUP BY ALL HAVING count(*) FILTER (WHERE NOT stays) > 0
