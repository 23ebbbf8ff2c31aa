-- Sign-up outcomes replayed one request at a time in seq order: the accepted
-- ids, names and emails so far are carried from step to step.
WITH RECURSIVE req AS (
  SELECT row_number() OVER (ORDER BY seq) AS k, seq, id, playername, email,
         (country_code IS NOT NULL AND length(country_code) = 3
          AND NOT regexp_matches(country_code, '\p{Ll}')
          AND id NOT IN (SELECT id FROM player)
          AND playername NOT IN (SELECT playername FROM player)
          AND email NOT IN (SELECT email FROM player)) AS passes
  FROM player_signups),
walk AS (
  SELECT CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BOOLEAN) AS ok,
         CAST([] AS BIGINT[]) AS ids, CAST([] AS VARCHAR[]) AS names, CAST([] AS VARCHAR[]) AS emails
  UNION ALL
  SELECT r.k, r.seq, d.ok,
         CASE WHEN d.ok THEN list_append(w.ids, r.id) ELSE w.ids END,
         CASE WHEN d.ok THEN list_append(w.names, r.playername) ELSE w.names END,
         CASE WHEN d.ok THEN list_append(w.emails, r.email) ELSE w.emails END
  FROM walk w
  JOIN req r ON r.k = w.k + 1
  CROSS JOIN LATERAL (
    SELECT r.passes AND NOT list_contains(w.ids, r.id) AND NOT list_contains(w.names, r.playername)
           AND NOT list_contains(w.emails, r.email) AS ok) d)
SELECT seq, ok FROM walk WHERE k > 0
