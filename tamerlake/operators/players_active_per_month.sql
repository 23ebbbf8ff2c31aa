-- Per stored rating month: known players rated, active, and the mean active rating.
SELECT r.year, r.month,
       CAST(count(DISTINCT r.p_id) AS INTEGER) AS rated_players,
       CAST(count(DISTINCT CASE WHEN r.monthly_rating > 0 THEN r.p_id END) AS INTEGER) AS active_players,
       avg(CASE WHEN r.monthly_rating > 0 THEN r.monthly_rating END) AS avg_active_rating
FROM player_ratings r JOIN player p ON p.id = r.p_id
GROUP BY r.year, r.month
