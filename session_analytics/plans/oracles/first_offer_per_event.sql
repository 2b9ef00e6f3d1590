-- First delivery position and copies per batch and event id.
SELECT batch_id, event_id, min(batch_seq) AS batch_seq, count(*) AS copies
FROM offered_events WHERE event_id IS NOT NULL GROUP BY 1, 2
