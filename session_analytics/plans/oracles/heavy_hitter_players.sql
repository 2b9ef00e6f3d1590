-- Players with at least one percent of rows with a player id (exact shares).
WITH c AS (SELECT player_id, count(*) AS n FROM offered_events WHERE player_id IS NOT NULL GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT player_id, n / total AS row_share FROM c, t WHERE n / total >= 0.01
