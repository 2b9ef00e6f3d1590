-- Per UTC day: depositing share of active players.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       count(DISTINCT player_id) AS active_players,
       count(DISTINCT CASE WHEN is_deposit THEN player_id END) AS depositing_players,
       count(DISTINCT CASE WHEN is_deposit THEN player_id END) / count(DISTINCT player_id) AS deposit_rate
FROM raw_session_events GROUP BY 1
