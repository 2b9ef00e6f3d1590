-- The existing landing table, unchanged.
SELECT event_id, player_id, session_id, event_time, game_id, platform, currency, stake_amount, session_duration_seconds, is_deposit, deposit_amount FROM raw_session_events
