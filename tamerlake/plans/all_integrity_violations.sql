-- Every integrity check's violations, tagged with the check's name.
SELECT DISTINCT * FROM (
SELECT 'check_unique' AS check_name, table_name, rule, id FROM (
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
) AS check_unique
UNION ALL
SELECT 'check_not_null' AS check_name, table_name, rule, id FROM (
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
) AS check_not_null
UNION ALL
SELECT 'check_domain' AS check_name, table_name, rule, id FROM (
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'species' AS table_name, 'element1' AS rule, id FROM species
   WHERE element1 NOT IN ('Water', 'Fire', 'Air', 'Earth', 'Ice', 'Electric', 'Light', 'Dark') UNION ALL
  SELECT 'species', 'element2', id FROM species
   WHERE element2 NOT IN ('Water', 'Fire', 'Air', 'Earth', 'Ice', 'Electric', 'Light', 'Dark') UNION ALL
  SELECT 'species', 'elements_differ', id FROM species WHERE element2 = element1 UNION ALL
  SELECT 'species', 'rarity', id FROM species WHERE rarity < 3 OR rarity > 5 UNION ALL
  SELECT 'player_ratings', 'month', id FROM player_ratings WHERE month < 1 OR month > 12 UNION ALL
  SELECT 'guild_ratings', 'month', id FROM guild_ratings WHERE month < 1 OR month > 12)
) AS check_domain
UNION ALL
SELECT 'check_length' AS check_name, table_name, rule, id FROM (
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'player' AS table_name, 'country_code' AS rule, id FROM player WHERE length(country_code) > 3 UNION ALL
  SELECT 'guild', 'tag', id FROM guild WHERE length(tag) > 5)
) AS check_length
UNION ALL
SELECT 'check_foreign_keys' AS check_name, table_name, rule, id FROM (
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
) AS check_foreign_keys
UNION ALL
SELECT 'check_invariants' AS check_name, table_name, rule, id FROM (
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
) AS check_invariants
UNION ALL
SELECT 'duplicate_rating_months' AS check_name, table_name, rule, id FROM (
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'player_ratings' AS table_name, 'one_rating_a_month' AS rule, id,
         count(*) OVER (PARTITION BY p_id, year, month) AS n FROM player_ratings UNION ALL
  SELECT 'guild_ratings', 'one_rating_a_month', id,
         count(*) OVER (PARTITION BY g_id, year, month) FROM guild_ratings)
WHERE n > 1
) AS duplicate_rating_months
) AS all_checks
