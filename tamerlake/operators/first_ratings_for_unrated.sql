-- A 1000 / 1000 October 2021 row for every never-rated player and guild.
SELECT 'player' AS entity, id AS entity_id, 10 AS month, 2021 AS year, 1000 AS monthly_rating, 1000 AS all_time_rating
FROM player WHERE id NOT IN (SELECT p_id FROM player_ratings WHERE p_id IS NOT NULL)
UNION ALL
SELECT 'guild', id, 10, 2021, 1000, 1000
FROM guild WHERE id NOT IN (SELECT g_id FROM guild_ratings WHERE g_id IS NOT NULL)
