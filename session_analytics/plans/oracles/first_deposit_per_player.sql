-- Earliest deposit event per player, ties by smallest event id.
SELECT player_id, event_id, event_time, deposit_amount
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY event_time, event_id) AS rn
  FROM raw_session_events WHERE is_deposit
) WHERE rn = 1
