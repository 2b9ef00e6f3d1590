-- Gate report over daily metrics of curated offered rows.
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
daily AS (
  SELECT player_id, CAST(timezone('UTC', t_event_time) AS DATE) AS event_date,
         count(DISTINCT session_id) AS sessions
  FROM checked WHERE t_event_time IS NOT NULL GROUP BY 1, 2
),
agg AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE player_id IS NULL) AS p,
         count(*) FILTER (WHERE event_date IS NULL) AS d,
         count(*) FILTER (WHERE sessions IS NULL) AS s
  FROM daily
)
SELECT column_name, CAST(bad_rows AS BIGINT) AS bad_rows, CAST(total_rows AS BIGINT) AS total_rows,
       total_rows >= 1 AND p = 0 AND d = 0 AND s = 0 AS passed
FROM agg, (VALUES ('player_id'), ('event_date'), ('sessions')) v(column_name),
     LATERAL (SELECT CASE column_name WHEN 'player_id' THEN p WHEN 'event_date' THEN d ELSE s END AS bad_rows)
