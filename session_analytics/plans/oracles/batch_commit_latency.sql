-- Arrival to earliest commit per committed batch.
WITH c AS (
  SELECT batch_id, committed_at, received_at,
         row_number() OVER (PARTITION BY batch_id ORDER BY committed_at, received_at) AS rn
  FROM ingest_batches WHERE status = 'committed'
),
a AS (SELECT batch_id, count(*) AS attempts FROM ingest_batches GROUP BY 1)
SELECT c.batch_id, c.received_at, c.committed_at, a.attempts,
       (epoch_us(c.committed_at) - epoch_us(c.received_at)) / 1000000.0 AS latency_seconds
FROM c JOIN a USING (batch_id) WHERE rn = 1
