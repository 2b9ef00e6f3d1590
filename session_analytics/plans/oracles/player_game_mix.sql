-- Per player: distinct games, the top game (ties by smallest id) and counts.
WITH pg AS (SELECT player_id, game_id, count(*) AS n FROM raw_session_events GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, game_id) AS rn,
         count(*) OVER (PARTITION BY player_id) AS games,
         sum(n) OVER (PARTITION BY player_id) AS events
  FROM pg
)
SELECT player_id, CAST(games AS BIGINT) AS games, game_id AS top_game, CAST(n AS BIGINT) AS top_game_events,
       CAST(events AS BIGINT) AS events
FROM r WHERE rn = 1
