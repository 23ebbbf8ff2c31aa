-- Child rows whose non-NULL reference matches no parent id.
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'guild' AS table_name, 'leader' AS rule, id FROM guild
   WHERE leader IS NOT NULL AND leader NOT IN (SELECT id FROM player WHERE id IS NOT NULL) UNION ALL
  SELECT 'player', 'guild', id FROM player
   WHERE guild IS NOT NULL AND guild NOT IN (SELECT id FROM guild WHERE id IS NOT NULL) UNION ALL
  SELECT 'owned_monsters', 'l_id', id FROM owned_monsters
   WHERE l_id IS NOT NULL AND l_id NOT IN (SELECT id FROM species WHERE id IS NOT NULL) UNION ALL
  SELECT 'owned_monsters', 'p_id', id FROM owned_monsters
   WHERE p_id IS NOT NULL AND p_id NOT IN (SELECT id FROM player WHERE id IS NOT NULL) UNION ALL
  SELECT 'player_ratings', 'p_id', id FROM player_ratings
   WHERE p_id IS NOT NULL AND p_id NOT IN (SELECT id FROM player WHERE id IS NOT NULL) UNION ALL
  SELECT 'guild_ratings', 'g_id', id FROM guild_ratings
   WHERE g_id IS NOT NULL AND g_id NOT IN (SELECT id FROM guild WHERE id IS NOT NULL))
