-- Mean whole years of rating history per rated member, by guild.
WITH n AS (
  SELECT r.p_id, count(*) AS n FROM player_ratings r JOIN player p ON p.id = r.p_id GROUP BY r.p_id)
SELECT g.id AS g_id, g.guildname, CAST(avg(trunc(n.n / 12)) AS FLOAT) AS avg_veteranness
FROM guild g JOIN player p ON p.guild = g.id JOIN n ON n.p_id = p.id
GROUP BY g.id, g.guildname
