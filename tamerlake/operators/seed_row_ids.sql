-- New player_ratings ids for never-rated players: the next ids after the
-- largest stored one, given in player id order.
SELECT id AS p_id, (SELECT max(id) FROM player_ratings) + row_number() OVER (ORDER BY id) AS id
FROM player WHERE id NOT IN (SELECT p_id FROM player_ratings WHERE p_id IS NOT NULL)
