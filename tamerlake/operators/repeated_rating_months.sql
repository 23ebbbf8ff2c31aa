-- Rating rows sharing their entity, year and month with another row.
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'player_ratings' AS table_name, 'one_rating_a_month' AS rule, id,
         count(*) OVER (PARTITION BY p_id, year, month) AS n FROM player_ratings UNION ALL
  SELECT 'guild_ratings', 'one_rating_a_month', id,
         count(*) OVER (PARTITION BY g_id, year, month) FROM guild_ratings)
WHERE n > 1
