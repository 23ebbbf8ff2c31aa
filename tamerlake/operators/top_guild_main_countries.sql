-- Most common member country of each of the ten best-rated guilds, ties kept.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY g_id ORDER BY year DESC, month DESC, id DESC) AS rn
    FROM guild_ratings) WHERE rn = 1),
top AS (
  SELECT g_id, monthly_rating, all_time_rating FROM latest
  ORDER BY all_time_rating DESC, monthly_rating DESC, g_id LIMIT 10),
c AS (
  SELECT guild AS g_id, country_code, count(*) AS n FROM player
  WHERE guild IN (SELECT g_id FROM top) GROUP BY guild, country_code),
t AS (SELECT g_id, sum(n) AS total, max(n) AS mx FROM c GROUP BY g_id)
SELECT top.g_id, g.guildname, top.monthly_rating, top.all_time_rating,
       CAST(c.n AS INTEGER) AS country_pcount, CAST(t.total AS INTEGER) AS total_pcount, c.country_code
FROM top JOIN guild g ON g.id = top.g_id JOIN t ON t.g_id = top.g_id
JOIN c ON c.g_id = top.g_id AND c.n = t.mx
