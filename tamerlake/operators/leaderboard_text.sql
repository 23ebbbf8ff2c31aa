-- The whole leaderboard folded into one name:rating: string.
WITH board AS (
  SELECT p.id AS p_id, p.playername, r.all_time_rating
  FROM player p JOIN (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY year DESC, month DESC, id DESC) AS rn
      FROM player_ratings) WHERE rn = 1) r ON r.p_id = p.id)
SELECT coalesce(string_agg(playername || ':' || CAST(all_time_rating AS VARCHAR) || ':', ''
                ORDER BY all_time_rating DESC, playername COLLATE "binary", p_id), '') AS leaderboard
FROM board
