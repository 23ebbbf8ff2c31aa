-- Mean active months per active player, by country code as stored.
WITH active AS (
  SELECT r.p_id, count(*) AS a FROM player_ratings r JOIN player p ON p.id = r.p_id
  WHERE r.monthly_rating > 0 GROUP BY r.p_id)
SELECT p.country_code, CAST(avg(a.a) AS FLOAT) AS player_retention
FROM player p JOIN active a ON a.p_id = p.id
GROUP BY p.country_code
