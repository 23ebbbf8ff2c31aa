-- September 2021 rating rows of both tables carried into October, ratings times 1.1.
SELECT 'player' AS entity, p_id AS entity_id, 10 AS month, 2021 AS year,
       CAST(round(monthly_rating * 1.1) AS INTEGER) AS monthly_rating,
       CAST(round(all_time_rating * 1.1) AS INTEGER) AS all_time_rating
FROM player_ratings WHERE year = 2021 AND month = 9
UNION ALL
SELECT 'guild', g_id, 10, 2021,
       CAST(round(monthly_rating * 1.1) AS INTEGER), CAST(round(all_time_rating * 1.1) AS INTEGER)
FROM guild_ratings WHERE year = 2021 AND month = 9
