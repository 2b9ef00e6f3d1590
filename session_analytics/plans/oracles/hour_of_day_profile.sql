-- Per UTC hour of day over all dates.
SELECT CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour_of_day,
       count(*) AS events, count(DISTINCT player_id) AS players, sum(stake_amount) AS stake_total
FROM raw_session_events GROUP BY 1
