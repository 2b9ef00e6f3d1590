-- Landed events against what the committed batches give when they land in order.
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
valid AS (SELECT batch_id FROM checked GROUP BY 1 HAVING count(*) FILTER (WHERE bad) = 0),
expected AS (
  SELECT * FROM checked
  WHERE batch_id IN (SELECT batch_id FROM valid) AND batch_id IN (SELECT batch_id FROM ingest_batches WHERE status = 'committed')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_id, batch_seq) = 1
),
compared AS (
  SELECT event_id, e.batch_id,
    CASE WHEN l.player_id IS NULL THEN 'missing' WHEN e.batch_id IS NULL THEN 'unexplained'
         WHEN l.player_id IS DISTINCT FROM e.player_id OR l.session_id IS DISTINCT FROM e.session_id OR l.event_time IS DISTINCT FROM e.t_event_time OR l.game_id IS DISTINCT FROM e.game_id OR l.platform IS DISTINCT FROM e.platform OR l.currency IS DISTINCT FROM e.currency OR l.stake_amount IS DISTINCT FROM e.t_stake_amount OR l.session_duration_seconds IS DISTINCT FROM e.t_session_duration_seconds OR l.is_deposit IS DISTINCT FROM e.t_is_deposit OR l.deposit_amount IS DISTINCT FROM e.t_deposit_amount THEN 'altered' END AS finding
  FROM expected e FULL JOIN raw_session_events l USING (event_id)
)
SELECT event_id, finding, batch_id FROM compared WHERE finding IS NOT NULL
