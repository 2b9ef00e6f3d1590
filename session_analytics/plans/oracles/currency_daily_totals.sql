-- Per currency code and UTC day, unconverted.
SELECT currency, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       count(*) AS events, count(DISTINCT player_id) AS players,
       sum(stake_amount) AS stake_total,
       sum(CASE WHEN is_deposit THEN deposit_amount ELSE 0.0 END) AS deposit_total
FROM raw_session_events GROUP BY 1, 2
