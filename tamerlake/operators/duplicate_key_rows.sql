-- Rows breaking a primary key or unique column (exact repeats included).
WITH rules(table_name, rule, id, v) AS (
  SELECT 'species', 'id', id, CAST(id AS VARCHAR) FROM species UNION ALL
  SELECT 'species', 'name', id, name FROM species UNION ALL
  SELECT 'player', 'id', id, CAST(id AS VARCHAR) FROM player UNION ALL
  SELECT 'player', 'playername', id, playername FROM player UNION ALL
  SELECT 'player', 'email', id, email FROM player UNION ALL
  SELECT 'guild', 'id', id, CAST(id AS VARCHAR) FROM guild UNION ALL
  SELECT 'guild', 'guildname', id, guildname FROM guild UNION ALL
  SELECT 'guild', 'tag', id, tag FROM guild UNION ALL
  SELECT 'owned_monsters', 'id', id, CAST(id AS VARCHAR) FROM owned_monsters UNION ALL
  SELECT 'player_ratings', 'id', id, CAST(id AS VARCHAR) FROM player_ratings UNION ALL
  SELECT 'guild_ratings', 'id', id, CAST(id AS VARCHAR) FROM guild_ratings)
SELECT DISTINCT table_name, rule, id FROM (
  SELECT *, count(*) OVER (PARTITION BY table_name, rule, v) AS n FROM rules WHERE v IS NOT NULL)
WHERE n > 1
