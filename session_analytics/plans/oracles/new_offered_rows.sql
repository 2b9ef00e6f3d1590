-- Offered rows whose event id is not landed (null ids kept).
SELECT batch_id, batch_seq, event_id FROM offered_events o
WHERE NOT EXISTS (SELECT 1 FROM raw_session_events r WHERE r.event_id = o.event_id)
