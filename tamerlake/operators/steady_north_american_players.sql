-- North American players whose six newest monthly ratings are strong and steady.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY year DESC, month DESC, id DESC) AS rn
  FROM player_ratings),
l AS (
  SELECT p_id, min(monthly_rating) AS mn, max(monthly_rating) AS mx, max(all_time_rating) AS best
  FROM r WHERE rn <= 6 GROUP BY p_id)
SELECT p.id AS p_id, p.playername, p.email, l.mn AS min_mr, l.mx AS max_mr
FROM player p JOIN l ON l.p_id = p.id
WHERE p.country_code IN ('USA', 'MEX', 'CAN') AND CAST(l.mx AS BIGINT) - l.mn < 50 AND l.best >= 2000
