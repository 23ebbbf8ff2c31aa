-- Each player's six newest rating rows, numbered newest first.
SELECT p_id, CAST(rn AS INTEGER) AS rn, id, month, year, monthly_rating, all_time_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY year DESC, month DESC, id DESC) AS rn
  FROM player_ratings) WHERE rn <= 6
