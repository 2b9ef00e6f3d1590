-- Session ids under two or more player ids.
SELECT session_id, count(DISTINCT player_id) AS players, count(*) AS events, min(player_id) AS first_player_id
FROM raw_session_events GROUP BY 1 HAVING count(DISTINCT player_id) >= 2
