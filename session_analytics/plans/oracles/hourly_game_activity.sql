-- Per game and UTC clock hour.
SELECT game_id, date_trunc('hour', timezone('UTC', event_time)) AS window_start,
       count(*) AS events, count(DISTINCT player_id) AS players, sum(stake_amount) AS stake_total
FROM raw_session_events GROUP BY 1, 2
