-- Events outside the generator's value ranges, bounds inclusive.
WITH f AS (
  SELECT event_id,
         isnan(stake_amount) OR stake_amount < 0.5 OR stake_amount > 50.0 AS stake_out,
         session_duration_seconds < 60 OR session_duration_seconds > 7200 AS duration_out,
         CASE WHEN is_deposit THEN isnan(deposit_amount) OR deposit_amount < 5.0 OR deposit_amount > 200.0
              ELSE isnan(deposit_amount) OR deposit_amount <> 0 END AS deposit_out
  FROM raw_session_events
)
SELECT * FROM f WHERE stake_out OR duration_out OR deposit_out
