-- One row per copy group: the smallest event id.
SELECT min(event_id) AS event_id, player_id, session_id, event_time, game_id, platform, currency,
       stake_amount, session_duration_seconds, is_deposit, deposit_amount
FROM raw_session_events
GROUP BY ALL
