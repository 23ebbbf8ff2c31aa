-- Rows with NULL in a required column.
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'species' AS table_name, 'id' AS rule, id FROM species WHERE id IS NULL UNION ALL
  SELECT 'species', 'name', id FROM species WHERE name IS NULL UNION ALL
  SELECT 'species', 'element1', id FROM species WHERE element1 IS NULL UNION ALL
  SELECT 'species', 'rarity', id FROM species WHERE rarity IS NULL UNION ALL
  SELECT 'player', 'id', id FROM player WHERE id IS NULL UNION ALL
  SELECT 'player', 'playername', id FROM player WHERE playername IS NULL UNION ALL
  SELECT 'player', 'email', id FROM player WHERE email IS NULL UNION ALL
  SELECT 'player', 'country_code', id FROM player WHERE country_code IS NULL UNION ALL
  SELECT 'player', 'coins', id FROM player WHERE coins IS NULL UNION ALL
  SELECT 'player', 'rolls', id FROM player WHERE rolls IS NULL UNION ALL
  SELECT 'player', 'wins', id FROM player WHERE wins IS NULL UNION ALL
  SELECT 'player', 'losses', id FROM player WHERE losses IS NULL UNION ALL
  SELECT 'player', 'total_battles', id FROM player WHERE total_battles IS NULL UNION ALL
  SELECT 'guild', 'id', id FROM guild WHERE id IS NULL UNION ALL
  SELECT 'guild', 'guildname', id FROM guild WHERE guildname IS NULL UNION ALL
  SELECT 'guild', 'tag', id FROM guild WHERE tag IS NULL UNION ALL
  SELECT 'guild', 'leader', id FROM guild WHERE leader IS NULL UNION ALL
  SELECT 'owned_monsters', 'id', id FROM owned_monsters WHERE id IS NULL UNION ALL
  SELECT 'owned_monsters', 'l_id', id FROM owned_monsters WHERE l_id IS NULL UNION ALL
  SELECT 'owned_monsters', 'p_id', id FROM owned_monsters WHERE p_id IS NULL UNION ALL
  SELECT 'owned_monsters', 'in_team', id FROM owned_monsters WHERE in_team IS NULL UNION ALL
  SELECT 'owned_monsters', 'fav', id FROM owned_monsters WHERE fav IS NULL UNION ALL
  SELECT 'player_ratings', 'id', id FROM player_ratings WHERE id IS NULL UNION ALL
  SELECT 'player_ratings', 'p_id', id FROM player_ratings WHERE p_id IS NULL UNION ALL
  SELECT 'player_ratings', 'month', id FROM player_ratings WHERE month IS NULL UNION ALL
  SELECT 'player_ratings', 'year', id FROM player_ratings WHERE year IS NULL UNION ALL
  SELECT 'player_ratings', 'monthly_rating', id FROM player_ratings WHERE monthly_rating IS NULL UNION ALL
  SELECT 'player_ratings', 'all_time_rating', id FROM player_ratings WHERE all_time_rating IS NULL UNION ALL
  SELECT 'guild_ratings', 'id', id FROM guild_ratings WHERE id IS NULL UNION ALL
  SELECT 'guild_ratings', 'g_id', id FROM guild_ratings WHERE g_id IS NULL UNION ALL
  SELECT 'guild_ratings', 'month', id FROM guild_ratings WHERE month IS NULL UNION ALL
  SELECT 'guild_ratings', 'year', id FROM guild_ratings WHERE year IS NULL UNION ALL
  SELECT 'guild_ratings', 'monthly_rating', id FROM guild_ratings WHERE monthly_rating IS NULL UNION ALL
  SELECT 'guild_ratings', 'all_time_rating', id FROM guild_ratings WHERE all_time_rating IS NULL)
