-- Outcome of each guild deletion request, settled in seq order: a name's first
-- request succeeds when some guild has the name and none of those guilds is
-- rated; nothing in the batch can re-create a name, so later requests fail.
WITH first AS (SELECT guildname, min(seq) AS seq FROM guild_deletions GROUP BY guildname),
deletable AS (
  SELECT DISTINCT g.guildname FROM guild g
  WHERE g.guildname NOT IN (
    SELECT g2.guildname FROM guild g2 JOIN guild_ratings r ON r.g_id = g2.id))
SELECT d.seq, (d.seq = f.seq AND d.guildname IN (SELECT guildname FROM deletable)) AS ok
FROM guild_deletions d JOIN first f ON f.guildname = d.guildname
