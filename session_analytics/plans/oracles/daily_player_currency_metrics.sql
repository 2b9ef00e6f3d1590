-- Daily player metrics per currency code.
SELECT player_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, currency,
       count(DISTINCT session_id) AS sessions, count(*) AS events, sum(stake_amount) AS stake_total,
       avg(stake_amount) AS avg_stake_amount,
       sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0.0 END) AS deposit_amount_total
FROM raw_session_events GROUP BY 1, 2, 3
