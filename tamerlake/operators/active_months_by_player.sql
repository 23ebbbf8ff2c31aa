-- Active rating rows (monthly_rating > 0) of each known player.
SELECT r.p_id, CAST(count(*) AS INTEGER) AS active_months
FROM player_ratings r JOIN player p ON p.id = r.p_id
WHERE r.monthly_rating > 0
GROUP BY r.p_id
