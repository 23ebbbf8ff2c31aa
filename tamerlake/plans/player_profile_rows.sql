-- One summary row per player: label, win rate, activity, latest all-time rating.
WITH active AS (
  SELECT r.p_id, count(*) AS a FROM player_ratings r JOIN player p ON p.id = r.p_id
  WHERE r.monthly_rating > 0 GROUP BY r.p_id),
rare AS (
  SELECT o.p_id, count(*) AS c FROM owned_monsters o JOIN species s ON s.id = o.l_id
  WHERE s.rarity = 5 GROUP BY o.p_id),
latest AS (
  SELECT p_id, all_time_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY year DESC, month DESC, id DESC) AS rn
    FROM player_ratings) WHERE rn = 1)
SELECT p.id AS p_id,
       concat(CASE WHEN coalesce(a.a, 0) >= 1 AND p.rolls > 99 THEN 'whale' ELSE '' END, '-',
              CASE WHEN coalesce(r.c, 0) > 0 AND 20 * r.c > p.rolls THEN 'lucky' ELSE '' END, '-',
              CASE WHEN coalesce(a.a, 0) >= 1 AND p.coins > 9999 THEN 'hoarder' ELSE '' END) AS classification,
       CAST(p.wins AS DOUBLE) / nullif(CAST(p.wins AS BIGINT) + p.losses, 0) AS player_wr,
       CAST(coalesce(a.a, 0) AS INTEGER) AS active_months,
       l.all_time_rating AS latest_all_time_rating,
       p.guild
FROM player p LEFT JOIN active a ON a.p_id = p.id LEFT JOIN rare r ON r.p_id = p.id
LEFT JOIN latest l ON l.p_id = p.id
