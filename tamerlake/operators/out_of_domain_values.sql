-- Values outside the declared element set, rarity range and month range.
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'species' AS table_name, 'element1' AS rule, id FROM species
   WHERE element1 NOT IN ('Water', 'Fire', 'Air', 'Earth', 'Ice', 'Electric', 'Light', 'Dark') UNION ALL
  SELECT 'species', 'element2', id FROM species
   WHERE element2 NOT IN ('Water', 'Fire', 'Air', 'Earth', 'Ice', 'Electric', 'Light', 'Dark') UNION ALL
  SELECT 'species', 'elements_differ', id FROM species WHERE element2 = element1 UNION ALL
  SELECT 'species', 'rarity', id FROM species WHERE rarity < 3 OR rarity > 5 UNION ALL
  SELECT 'player_ratings', 'month', id FROM player_ratings WHERE month < 1 OR month > 12 UNION ALL
  SELECT 'guild_ratings', 'month', id FROM guild_ratings WHERE month < 1 OR month > 12)
