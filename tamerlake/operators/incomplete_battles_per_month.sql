-- Mean of each player's incomplete battles per active month, truncated per player.
WITH active AS (
  SELECT r.p_id, count(*) AS a FROM player_ratings r JOIN player p ON p.id = r.p_id
  WHERE r.monthly_rating > 0 GROUP BY r.p_id)
SELECT CAST(avg(trunc((CAST(p.total_battles AS BIGINT) - p.wins - p.losses) / coalesce(a.a, 1))) AS FLOAT)
       AS avg_ig_per_month_per_player
FROM player p LEFT JOIN active a ON a.p_id = p.id
