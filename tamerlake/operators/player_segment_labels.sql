-- Whale / lucky / hoarder label of every player.
WITH active AS (
  SELECT r.p_id, count(*) AS a FROM player_ratings r JOIN player p ON p.id = r.p_id
  WHERE r.monthly_rating > 0 GROUP BY r.p_id),
rare AS (
  SELECT o.p_id, count(*) AS c FROM owned_monsters o JOIN species s ON s.id = o.l_id
  WHERE s.rarity = 5 GROUP BY o.p_id)
SELECT p.id AS p_id, p.playername, p.email,
       concat(CASE WHEN coalesce(a.a, 0) >= 1 AND p.rolls > 99 THEN 'whale' ELSE '' END, '-',
              CASE WHEN coalesce(r.c, 0) > 0 AND 20 * r.c > p.rolls THEN 'lucky' ELSE '' END, '-',
              CASE WHEN coalesce(a.a, 0) >= 1 AND p.coins > 9999 THEN 'hoarder' ELSE '' END) AS classification
FROM player p LEFT JOIN active a ON a.p_id = p.id LEFT JOIN rare r ON r.p_id = p.id
