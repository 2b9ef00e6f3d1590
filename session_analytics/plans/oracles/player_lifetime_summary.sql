-- One row per player over their whole history.
WITH ev AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM raw_session_events)
SELECT player_id, min(event_date) AS first_date, max(event_date) AS last_date,
       CAST(count(DISTINCT event_date) AS INTEGER) AS active_days, count(*) AS events,
       count(DISTINCT session_id) AS sessions, sum(stake_amount) AS stake_total,
       sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0.0 END) AS deposit_total,
       CAST(count(*) FILTER (WHERE is_deposit) AS BIGINT) AS deposit_events
FROM ev GROUP BY 1
