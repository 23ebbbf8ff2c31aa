-- Players naming each guild id.
SELECT guild AS g_id, CAST(count(*) AS INTEGER) AS members
FROM player WHERE guild IS NOT NULL GROUP BY guild
