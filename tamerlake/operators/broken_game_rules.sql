-- Documented but unenforced game rules.
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'player' AS table_name, 'coins' AS rule, id FROM player WHERE coins < 0 UNION ALL
  SELECT 'player', 'rolls', id FROM player WHERE rolls < 0 UNION ALL
  SELECT 'player', 'wins', id FROM player WHERE wins < 0 UNION ALL
  SELECT 'player', 'losses', id FROM player WHERE losses < 0 UNION ALL
  SELECT 'player', 'total_battles', id FROM player WHERE total_battles < 0 UNION ALL
  SELECT 'player', 'results_within_battles', id FROM player
   WHERE CAST(wins AS BIGINT) + losses > total_battles UNION ALL
  SELECT 'player_ratings', 'monthly_rating', id FROM player_ratings WHERE monthly_rating < 0 UNION ALL
  SELECT 'player_ratings', 'all_time_rating', id FROM player_ratings WHERE all_time_rating < 0 UNION ALL
  SELECT 'guild_ratings', 'monthly_rating', id FROM guild_ratings WHERE monthly_rating < 0 UNION ALL
  SELECT 'guild_ratings', 'all_time_rating', id FROM guild_ratings WHERE all_time_rating < 0 UNION ALL
  SELECT 'guild', 'leader_is_member', g.id FROM guild g JOIN player p ON p.id = g.leader
   WHERE p.guild IS NULL OR p.guild <> g.id UNION ALL
  SELECT 'player', 'team_at_most_5', p_id FROM owned_monsters WHERE in_team
   GROUP BY p_id HAVING count(*) > 5)
