-- Rows breaking the contract: first bad column and how many.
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
)
SELECT batch_id, batch_seq, event_id,
       CASE WHEN b_event_id THEN 'event_id' WHEN b_player_id THEN 'player_id' WHEN b_session_id THEN 'session_id' WHEN b_event_time THEN 'event_time' WHEN b_game_id THEN 'game_id' WHEN b_platform THEN 'platform' WHEN b_currency THEN 'currency' WHEN b_stake_amount THEN 'stake_amount' WHEN b_session_duration_seconds THEN 'session_duration_seconds' WHEN b_is_deposit THEN 'is_deposit' WHEN b_deposit_amount THEN 'deposit_amount' END AS bad_column,
       CAST(CAST(b_event_id AS INTEGER) + CAST(b_player_id AS INTEGER) + CAST(b_session_id AS INTEGER) + CAST(b_event_time AS INTEGER) + CAST(b_game_id AS INTEGER) + CAST(b_platform AS INTEGER) + CAST(b_currency AS INTEGER) + CAST(b_stake_amount AS INTEGER) + CAST(b_session_duration_seconds AS INTEGER) + CAST(b_is_deposit AS INTEGER) + CAST(b_deposit_amount AS INTEGER) AS INTEGER) AS bad_columns
FROM checked WHERE bad
