-- The ten guild ids with the best latest rating row.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY year DESC, month DESC, id DESC) AS rn
    FROM guild_ratings) WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY all_time_rating DESC, monthly_rating DESC, g_id) AS INTEGER) AS place,
       g_id, monthly_rating, all_time_rating
FROM latest
ORDER BY all_time_rating DESC, monthly_rating DESC, g_id
LIMIT 10
