-- Every landing row once, with its UTC event date.
SELECT event_id, player_id, session_id, event_time, game_id, platform, currency, stake_amount, session_duration_seconds, is_deposit, deposit_amount, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM raw_session_events WHERE event_time IS NOT NULL
