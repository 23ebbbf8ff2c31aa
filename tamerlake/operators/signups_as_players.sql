-- Sign-ups as full player rows with default counters and no guild.
SELECT seq, id, playername, email, country_code, 0 AS coins, 0 AS rolls, 0 AS wins, 0 AS losses,
       0 AS total_battles, CAST(NULL AS BIGINT) AS guild
FROM player_signups
