-- Players of the guild named 'Squid Game' living in KOR.
SELECT p.id, p.playername, p.email, p.coins, p.rolls, p.wins, p.losses, p.total_battles
FROM player p
WHERE p.country_code = 'KOR' AND p.guild IN (SELECT id FROM guild WHERE guildname = 'Squid Game')
