-- The newest rating row of every player id in the history.
SELECT id, p_id, month, year, monthly_rating, all_time_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY year DESC, month DESC, id DESC) AS rn
  FROM player_ratings) WHERE rn = 1
