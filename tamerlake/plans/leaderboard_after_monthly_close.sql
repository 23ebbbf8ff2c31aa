-- Leaderboard over player ratings once the October 2021 rows are appended:
-- September rows rolled forward (x 1.1) and 1000 seeds for never-rated players,
-- numbered after the largest stored id, rolled rows in source-id order first.
WITH mx AS (SELECT max(id) AS m FROM player_ratings),
added AS (
  SELECT p_id, CAST(round(all_time_rating * 1.1) AS INTEGER) AS all_time_rating, id AS src
  FROM player_ratings WHERE year = 2021 AND month = 9
  UNION ALL
  SELECT id, 1000, NULL FROM player WHERE id NOT IN (SELECT p_id FROM player_ratings WHERE p_id IS NOT NULL)),
numbered AS (
  SELECT (SELECT m FROM mx) + row_number() OVER (ORDER BY src NULLS LAST, p_id) AS id,
         p_id, 10 AS month, 2021 AS year, all_time_rating
  FROM added),
ratings AS (
  SELECT id, p_id, month, year, all_time_rating FROM player_ratings
  UNION ALL SELECT id, p_id, month, year, all_time_rating FROM numbered)
SELECT p.id AS p_id, p.playername, r.all_time_rating
FROM player p JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY year DESC, month DESC, id DESC) AS rn
    FROM ratings) WHERE rn = 1) r ON r.p_id = p.id
