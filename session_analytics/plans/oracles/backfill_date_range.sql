-- Retention rows of the middle of the data: a week after the first date to a week before the last.
WITH bounds AS (
  SELECT min(CAST(timezone('UTC', event_time) AS DATE)) AS lo, max(CAST(timezone('UTC', event_time) AS DATE)) AS hi
  FROM raw_session_events
),
rng AS (
  SELECT CASE WHEN hi - 7 < lo + 7 THEN lo ELSE lo + 7 END AS first_day,
         CASE WHEN hi - 7 < lo + 7 THEN hi ELSE hi - 7 END AS last_day
  FROM bounds
),
full_table AS (
  WITH daily AS (
    SELECT player_id,
           CAST(timezone('UTC', event_time) AS DATE) AS event_date,
           count(DISTINCT session_id) AS sessions,
           CAST(sum(session_duration_seconds) AS DOUBLE) / 60 AS total_session_minutes,
           avg(stake_amount) AS avg_stake_amount,
           sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0.0 END) AS deposit_amount_total
    FROM raw_session_events
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2
  )
  SELECT d1.player_id, d1.event_date, d1.sessions, d1.total_session_minutes,
         d1.avg_stake_amount, d1.deposit_amount_total,
         d2.player_id IS NOT NULL AS returned_next_day
  FROM daily d1
  LEFT JOIN daily d2 ON d1.player_id = d2.player_id AND d2.event_date = d1.event_date + 1
)
SELECT f.* FROM full_table f, rng WHERE f.event_date BETWEEN rng.first_day AND rng.last_day
