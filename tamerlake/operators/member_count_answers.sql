-- Member-count lookups; -1 for unknown, empty or NULL guild ids.
SELECT l.seq, l.g_id, CAST(coalesce(m.n, -1) AS INTEGER) AS members
FROM lookup_requests l
LEFT JOIN (SELECT guild, count(*) AS n FROM player WHERE guild IS NOT NULL GROUP BY guild) m ON m.guild = l.g_id
WHERE l.kind = 'members'
