-- Ten players with the highest NaN-skipping stake total per UTC day.
WITH per AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, player_id,
         coalesce(sum(stake_amount) FILTER (WHERE NOT isnan(stake_amount)), 0.0) AS stake_total
  FROM raw_session_events GROUP BY 1, 2
)
SELECT event_date, CAST(stake_rank AS INTEGER) AS stake_rank, player_id, stake_total FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY stake_total DESC, player_id) AS stake_rank
  FROM per
) WHERE stake_rank <= 10
