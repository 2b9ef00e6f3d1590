-- Landing table without player_7, however the id is spelt.
SELECT * FROM raw_session_events WHERE lower(trim(player_id, ' ')) <> 'player_7'
