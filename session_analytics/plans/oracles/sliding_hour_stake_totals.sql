-- Per game, hour-long windows starting on every UTC quarter hour holding the event.
WITH ev AS (
  SELECT game_id, stake_amount,
         time_bucket(INTERVAL 15 MINUTE, timezone('UTC', event_time)) AS q
  FROM raw_session_events
),
w AS (
  SELECT game_id, stake_amount, q - INTERVAL 15 MINUTE * k AS window_start
  FROM ev, range(0, 4) r(k)
)
SELECT game_id, window_start, count(*) AS events, sum(stake_amount) AS stake_total
FROM w GROUP BY 1, 2
