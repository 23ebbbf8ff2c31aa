-- The newest rating row of every guild id in the history.
SELECT id, g_id, month, year, monthly_rating, all_time_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY year DESC, month DESC, id DESC) AS rn
  FROM guild_ratings) WHERE rn = 1
