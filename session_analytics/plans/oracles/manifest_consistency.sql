-- Offered batches reconciled with the manifest.
WITH o AS (SELECT batch_id, count(*) AS offered_rows FROM offered_events GROUP BY 1),
m AS (
  SELECT batch_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'committed') AS committed_attempts,
         arg_max(status, attempt) AS last_status
  FROM ingest_batches GROUP BY 1
)
SELECT coalesce(o.batch_id, m.batch_id) AS batch_id,
       CAST(coalesce(o.offered_rows, 0) AS BIGINT) AS offered_rows,
       CAST(coalesce(m.attempts, 0) AS BIGINT) AS attempts,
       CAST(coalesce(m.committed_attempts, 0) AS BIGINT) AS committed_attempts,
       m.last_status
FROM o FULL JOIN m ON o.batch_id = m.batch_id
