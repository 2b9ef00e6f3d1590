-- Platform-wide totals per UTC day.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       count(DISTINCT player_id) AS active_players, count(*) AS events,
       count(DISTINCT session_id) AS sessions, sum(stake_amount) AS stake_total,
       sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0.0 END) AS deposit_total
FROM raw_session_events GROUP BY 1
