-- Landing table after adding generated events: as many players as the table has, 7 days of 5 events
-- ending on its last UTC date, every value drawn from an MD5 of (seed 42, field, date, player, slot).
WITH params AS (
  SELECT count(DISTINCT player_id) AS n, max(CAST(timezone('UTC', event_time) AS DATE)) AS anchor
  FROM raw_session_events
),
slots AS (
  SELECT CAST(p.anchor - CAST(r.i // (p.n * 5) AS INTEGER) AS DATE) AS d,
         (r.i // 5) % p.n AS player,
         r.i % 5 AS slot
  FROM params p, range(0, p.n * 7 * 5) r(i)
),
draws AS (
  SELECT d, player, slot,
         md5(concat_ws('|', '42', 'event', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))) AS h_event,
         md5(concat_ws('|', '42', 'session', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))) AS h_session,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'second', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_second,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'game', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_game,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'platform', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_platform,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'currency', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_currency,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'stake', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_stake,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'duration', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_duration,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'deposit', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_deposit,
         CAST('0x' || substr(md5(concat_ws('|', '42', 'deposit_amount', CAST(d AS VARCHAR), CAST(player AS VARCHAR), CAST(slot AS VARCHAR))), 1, 8) AS UBIGINT) / 4294967296.0 AS u_deposit_amount
  FROM slots
),
generated AS (
  SELECT
    concat_ws('-', substr(h_event, 1, 8), substr(h_event, 9, 4), substr(h_event, 13, 4), substr(h_event, 17, 4), substr(h_event, 21, 12)) AS event_id,
    'player_' || CAST(player AS VARCHAR) AS player_id,
    concat_ws('-', substr(h_session, 1, 8), substr(h_session, 9, 4), substr(h_session, 13, 4), substr(h_session, 17, 4), substr(h_session, 21, 12)) AS session_id,
    to_timestamp(CAST(d - DATE '1970-01-01' AS BIGINT) * 86400 + CAST(floor(u_second * 86400) AS BIGINT)) AS event_time,
    ['slots_sunburst', 'blackjack_ace', 'roulette_classic'][CAST(floor(u_game * 3) AS INTEGER) + 1] AS game_id,
    ['web', 'mobile_ios', 'mobile_android'][CAST(floor(u_platform * 3) AS INTEGER) + 1] AS platform,
    ['USD', 'CAD'][CAST(floor(u_currency * 2) AS INTEGER) + 1] AS currency,
    round_even(0.5 + u_stake * 49.5, 2) AS stake_amount,
    CAST(60 + floor(u_duration * 7141) AS INTEGER) AS session_duration_seconds,
    u_deposit < 0.35 AS is_deposit,
    CASE WHEN u_deposit < 0.35 THEN round_even(5.0 + u_deposit_amount * 195.0, 2) ELSE 0.0 END AS deposit_amount
  FROM draws
)
SELECT event_id, player_id, session_id, event_time, game_id, platform, currency, stake_amount,
       session_duration_seconds, is_deposit, deposit_amount
FROM raw_session_events
UNION ALL
SELECT * FROM generated WHERE event_id NOT IN (SELECT event_id FROM raw_session_events)
