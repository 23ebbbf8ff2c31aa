-- One summary row per guild: members, size band, tier, pooled win rate, veteranness.
WITH m AS (
  SELECT guild AS g_id, count(*) AS n, sum(CAST(wins AS BIGINT)) AS w, sum(CAST(losses AS BIGINT)) AS l
  FROM player WHERE guild IS NOT NULL GROUP BY guild),
lr AS (
  SELECT g_id, all_time_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY year DESC, month DESC, id DESC) AS rn
    FROM guild_ratings) WHERE rn = 1),
n AS (
  SELECT r.p_id, count(*) AS n FROM player_ratings r JOIN player p ON p.id = r.p_id GROUP BY r.p_id),
v AS (
  SELECT p.guild AS g_id, avg(trunc(n.n / 12)) AS v FROM player p JOIN n ON n.p_id = p.id
  WHERE p.guild IS NOT NULL GROUP BY p.guild),
x AS (
  SELECT g.id AS g_id, g.guildname, CAST(coalesce(m.n, 0) AS INTEGER) AS members,
         CASE WHEN m.n >= 500 THEN 'large' WHEN m.n >= 100 THEN 'medium' WHEN m.n >= 1 THEN 'small' END AS size,
         lr.all_time_rating AS r, CAST(m.w AS DOUBLE) / nullif(m.w + m.l, 0) AS guild_aggregate_wr, v.v
  FROM guild g LEFT JOIN m ON m.g_id = g.id LEFT JOIN lr ON lr.g_id = g.id LEFT JOIN v ON v.g_id = g.id)
SELECT g_id, guildname, members, size,
       CASE WHEN size IS NULL THEN NULL
            WHEN r IS NULL OR r <= 0 THEN 'new'
            WHEN size = 'large' THEN CASE WHEN r >= 2000 THEN 'elite' WHEN r >= 1500 THEN 'average' ELSE 'casual' END
            WHEN size = 'medium' THEN CASE WHEN r >= 1750 THEN 'elite' WHEN r >= 1250 THEN 'average' ELSE 'casual' END
            ELSE CASE WHEN r >= 1500 THEN 'elite' WHEN r >= 1000 THEN 'average' ELSE 'casual' END
       END AS classification,
       guild_aggregate_wr, v AS avg_veteranness
FROM x
