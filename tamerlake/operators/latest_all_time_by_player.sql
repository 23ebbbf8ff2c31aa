-- Every rated player with the all-time rating of their latest rating row.
SELECT p.id AS p_id, p.playername, r.all_time_rating
FROM player p JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY year DESC, month DESC, id DESC) AS rn
    FROM player_ratings) WHERE rn = 1) r ON r.p_id = p.id
