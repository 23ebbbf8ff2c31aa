-- Each guild member's win rate beside the guild's pooled win rate.
WITH gw AS (
  SELECT guild AS g_id, sum(CAST(wins AS BIGINT)) AS w, sum(CAST(losses AS BIGINT)) AS l
  FROM player WHERE guild IS NOT NULL GROUP BY guild)
SELECT p.id AS p_id, p.playername,
       CAST(CAST(p.wins AS DOUBLE) / nullif(CAST(p.wins AS BIGINT) + p.losses, 0) AS FLOAT) AS player_wr,
       g.id AS g_id, g.guildname, g.tag,
       CAST(CAST(gw.w AS DOUBLE) / nullif(gw.w + gw.l, 0) AS FLOAT) AS guild_aggregate_wr
FROM player p JOIN guild g ON g.id = p.guild JOIN gw ON gw.g_id = g.id
