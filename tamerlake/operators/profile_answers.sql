-- Profile lookups as colon-separated records; '' for unknown ids.
SELECT l.seq, l.p_id,
       CASE WHEN p.id IS NULL THEN '' ELSE
         coalesce(CAST(p.id AS VARCHAR), '') || ':' || coalesce(p.playername, '') || ':' ||
         coalesce(p.email, '') || ':' || coalesce(p.country_code, '') || ':' ||
         coalesce(CAST(p.coins AS VARCHAR), '') || ':' || coalesce(CAST(p.rolls AS VARCHAR), '') || ':' ||
         coalesce(CAST(p.wins AS VARCHAR), '') || ':' || coalesce(CAST(p.losses AS VARCHAR), '') || ':' ||
         coalesce(CAST(p.total_battles AS VARCHAR), '') || ':' || coalesce(CAST(p.guild AS VARCHAR), '')
       END AS profile
FROM lookup_requests l LEFT JOIN player p ON p.id = l.p_id
WHERE l.kind = 'profile'
