-- One row per entity and month: the row with the highest id.
SELECT 'player' AS entity, p_id AS entity_id, year, month, max(id) AS id,
       arg_max(monthly_rating, id) AS monthly_rating, arg_max(all_time_rating, id) AS all_time_rating
FROM player_ratings GROUP BY p_id, year, month
UNION ALL
SELECT 'guild', g_id, year, month, max(id),
       arg_max(monthly_rating, id), arg_max(all_time_rating, id)
FROM guild_ratings GROUP BY g_id, year, month
