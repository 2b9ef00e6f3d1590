-- Per batch: rows offered, decision, rows inserted when all batches land in order.
WITH conv AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(event_time, '^\s+|\s+$', '', 'g'),
                             '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
         THEN TRY_CAST(CASE WHEN regexp_matches(regexp_replace(event_time, '^\s+|\s+$', '', 'g'), '(Z|[+-]\d{2}:\d{2})$')
                        THEN regexp_replace(event_time, '^\s+|\s+$', '', 'g')
                        ELSE regexp_replace(event_time, '^\s+|\s+$', '', 'g') || 'Z' END AS TIMESTAMPTZ) END AS t_event_time,
    CASE WHEN lower(stake_amount) = 'nan' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_matches(stake_amount, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN TRY_CAST(stake_amount AS DOUBLE) END AS t_stake_amount,
    CASE WHEN regexp_matches(session_duration_seconds, '^[+-]?\d+$')
         THEN TRY_CAST(session_duration_seconds AS INTEGER) END AS t_session_duration_seconds,
    CASE WHEN lower(is_deposit) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(is_deposit) IN ('false', 'f', 'no', 'n', '0') THEN false END AS t_is_deposit,
    CASE WHEN lower(deposit_amount) = 'nan' THEN CAST('NaN' AS DOUBLE)
         WHEN regexp_matches(deposit_amount, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN TRY_CAST(deposit_amount AS DOUBLE) END AS t_deposit_amount
  FROM offered_events
),
flags AS (
  SELECT *,
    event_id IS NULL AS b_event_id,
    player_id IS NULL AS b_player_id,
    session_id IS NULL AS b_session_id,
    t_event_time IS NULL AS b_event_time,
    game_id IS NULL AS b_game_id,
    platform IS NULL AS b_platform,
    currency IS NULL AS b_currency,
    t_stake_amount IS NULL AS b_stake_amount,
    t_session_duration_seconds IS NULL AS b_session_duration_seconds,
    t_is_deposit IS NULL AS b_is_deposit,
    t_deposit_amount IS NULL AS b_deposit_amount
  FROM conv
),
checked AS (
  SELECT *,
    b_event_id OR b_player_id OR b_session_id OR b_event_time OR b_game_id OR b_platform OR b_currency
      OR b_stake_amount OR b_session_duration_seconds OR b_is_deposit OR b_deposit_amount AS bad
  FROM flags
),
decision AS (SELECT batch_id, count(*) AS offered_rows, count(*) FILTER (WHERE bad) = 0 AS accepted FROM checked GROUP BY 1),
cand AS (
  SELECT c.* FROM checked c JOIN decision v USING (batch_id)
  WHERE v.accepted AND c.event_id NOT IN (SELECT event_id FROM raw_session_events)
),
winners AS (
  SELECT * FROM (
    SELECT batch_id, event_id, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, batch_seq) AS rn FROM cand
  ) WHERE rn = 1
),
ins AS (SELECT batch_id, count(*) AS n FROM winners GROUP BY 1)
SELECT v.batch_id, v.offered_rows, v.accepted, CAST(coalesce(i.n, 0) AS BIGINT) AS inserted_rows
FROM decision v LEFT JOIN ins i USING (batch_id)
