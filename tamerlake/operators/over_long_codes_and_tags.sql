-- Country codes over 3 and guild tags over 5 characters.
SELECT DISTINCT table_name, rule, id FROM (
  SELECT 'player' AS table_name, 'country_code' AS rule, id FROM player WHERE length(country_code) > 3 UNION ALL
  SELECT 'guild', 'tag', id FROM guild WHERE length(tag) > 5)
