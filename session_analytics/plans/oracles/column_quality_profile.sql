-- Rows, nulls, NaN values and distinct values per landing column.
SELECT 'event_id' AS column_name, count(*) AS total_rows, count(*) - count(event_id) AS null_count, 0 AS nan_count, count(DISTINCT event_id) AS distinct_count FROM raw_session_events
UNION ALL SELECT 'player_id', count(*), count(*) - count(player_id), 0, count(DISTINCT player_id) FROM raw_session_events
UNION ALL SELECT 'session_id', count(*), count(*) - count(session_id), 0, count(DISTINCT session_id) FROM raw_session_events
UNION ALL SELECT 'event_time', count(*), count(*) - count(event_time), 0, count(DISTINCT event_time) FROM raw_session_events
UNION ALL SELECT 'game_id', count(*), count(*) - count(game_id), 0, count(DISTINCT game_id) FROM raw_session_events
UNION ALL SELECT 'platform', count(*), count(*) - count(platform), 0, count(DISTINCT platform) FROM raw_session_events
UNION ALL SELECT 'currency', count(*), count(*) - count(currency), 0, count(DISTINCT currency) FROM raw_session_events
UNION ALL SELECT 'stake_amount', count(*), count(*) - count(stake_amount), count(*) FILTER (WHERE isnan(stake_amount)), count(DISTINCT stake_amount) FROM raw_session_events
UNION ALL SELECT 'session_duration_seconds', count(*), count(*) - count(session_duration_seconds), 0, count(DISTINCT session_duration_seconds) FROM raw_session_events
UNION ALL SELECT 'is_deposit', count(*), count(*) - count(is_deposit), 0, count(DISTINCT is_deposit) FROM raw_session_events
UNION ALL SELECT 'deposit_amount', count(*), count(*) - count(deposit_amount), count(*) FILTER (WHERE isnan(deposit_amount)), count(DISTINCT deposit_amount) FROM raw_session_events
