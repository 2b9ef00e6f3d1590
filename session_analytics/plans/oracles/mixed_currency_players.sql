-- Players with two or more currency codes, and their main one.
WITH pc AS (SELECT player_id, currency, count(*) AS n FROM raw_session_events GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, currency) AS rn,
         count(*) OVER (PARTITION BY player_id) AS currencies,
         sum(n) OVER (PARTITION BY player_id) AS events
  FROM pc
)
SELECT player_id, CAST(currencies AS BIGINT) AS currencies, CAST(events AS BIGINT) AS events, currency AS main_currency
FROM r WHERE rn = 1 AND currencies >= 2
