-- Rows appended by the monthly update: September 2021 rows rolled into
-- October (x 1.1, halves away from zero) and 1000 / 1000 seeds for entities
-- never rated, numbered per table after its largest id, rolled rows in
-- source-id order first, then seeds by entity id.
WITH added AS (
  SELECT 'player' AS entity, p_id AS entity_id, CAST(round(monthly_rating * 1.1) AS INTEGER) AS monthly_rating,
         CAST(round(all_time_rating * 1.1) AS INTEGER) AS all_time_rating, id AS src
  FROM player_ratings WHERE year = 2021 AND month = 9
  UNION ALL
  SELECT 'guild', g_id, CAST(round(monthly_rating * 1.1) AS INTEGER),
         CAST(round(all_time_rating * 1.1) AS INTEGER), id
  FROM guild_ratings WHERE year = 2021 AND month = 9
  UNION ALL
  SELECT 'player', id, 1000, 1000, NULL FROM player
  WHERE id NOT IN (SELECT p_id FROM player_ratings WHERE p_id IS NOT NULL)
  UNION ALL
  SELECT 'guild', id, 1000, 1000, NULL FROM guild
  WHERE id NOT IN (SELECT g_id FROM guild_ratings WHERE g_id IS NOT NULL))
SELECT CASE entity WHEN 'player' THEN (SELECT max(id) FROM player_ratings)
                   ELSE (SELECT max(id) FROM guild_ratings) END
       + row_number() OVER (PARTITION BY entity ORDER BY src NULLS LAST, entity_id) AS id,
       entity, entity_id, 10 AS month, 2021 AS year, monthly_rating, all_time_rating
FROM added
