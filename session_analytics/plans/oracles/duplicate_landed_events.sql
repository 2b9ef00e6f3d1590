-- Event ids in copy groups (equal in all ten other columns) of two or more.
WITH g AS (
  SELECT event_id,
         min(event_id) OVER (PARTITION BY player_id, session_id, event_time, game_id, platform, currency,
                             stake_amount, session_duration_seconds, is_deposit, deposit_amount) AS kept_event_id,
         count(*) OVER (PARTITION BY player_id, session_id, event_time, game_id, platform, currency,
                        stake_amount, session_duration_seconds, is_deposit, deposit_amount) AS copies
  FROM raw_session_events
)
SELECT event_id, kept_event_id, copies FROM g WHERE copies >= 2
