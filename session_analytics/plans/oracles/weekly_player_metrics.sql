-- Per player and ISO week starting Monday.
WITH ev AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM raw_session_events)
SELECT player_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
       CAST(count(DISTINCT event_date) AS INTEGER) AS active_days,
       count(DISTINCT session_id) AS sessions, count(*) AS events,
       CAST(sum(session_duration_seconds) AS DOUBLE) / 60 AS total_session_minutes,
       avg(stake_amount) AS avg_stake_amount,
       sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0.0 END) AS deposit_amount_total
FROM ev GROUP BY 1, 2
