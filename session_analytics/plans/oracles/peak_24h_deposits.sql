-- Per player, the largest sum of deposits in the 24 hours up to one of them.
WITH deposits AS (SELECT player_id, event_time, deposit_amount FROM raw_session_events WHERE is_deposit AND NOT isnan(deposit_amount)),
windows AS (
  SELECT a.player_id, a.event_time, sum(b.deposit_amount) AS total, count(*) AS deposits
  FROM (SELECT DISTINCT player_id, event_time FROM deposits) a
  JOIN deposits b ON b.player_id = a.player_id AND b.event_time <= a.event_time AND b.event_time > a.event_time - INTERVAL 24 HOUR
  GROUP BY 1, 2
)
SELECT player_id, total AS peak_total, event_time AS peak_end, deposits
FROM windows QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY round(total, 2) DESC, event_time) = 1
