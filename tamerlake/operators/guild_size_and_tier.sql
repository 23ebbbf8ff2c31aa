-- Size band and tier of each guild with members and a leader who is a player.
WITH m AS (SELECT guild AS g_id, count(*) AS n FROM player WHERE guild IS NOT NULL GROUP BY guild),
lr AS (
  SELECT g_id, all_time_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY year DESC, month DESC, id DESC) AS rn
    FROM guild_ratings) WHERE rn = 1),
x AS (
  SELECT g.id AS g_id, g.guildname, g.tag, lp.id AS leader_id, lp.playername AS leader_name,
         lp.country_code AS leader_country,
         CASE WHEN m.n >= 500 THEN 'large' WHEN m.n >= 100 THEN 'medium' ELSE 'small' END AS size,
         lr.all_time_rating AS r
  FROM guild g JOIN m ON m.g_id = g.id JOIN player lp ON lp.id = g.leader
  LEFT JOIN lr ON lr.g_id = g.id)
SELECT g_id, guildname, tag, leader_id, leader_name, leader_country, size,
       CASE WHEN r IS NULL OR r <= 0 THEN 'new'
            WHEN size = 'large' THEN CASE WHEN r >= 2000 THEN 'elite' WHEN r >= 1500 THEN 'average' ELSE 'casual' END
            WHEN size = 'medium' THEN CASE WHEN r >= 1750 THEN 'elite' WHEN r >= 1250 THEN 'average' ELSE 'casual' END
            ELSE CASE WHEN r >= 1500 THEN 'elite' WHEN r >= 1000 THEN 'average' ELSE 'casual' END
       END AS classification
FROM x
