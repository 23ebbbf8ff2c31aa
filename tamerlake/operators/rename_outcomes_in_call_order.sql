-- Rename outcomes replayed one request at a time in seq order: the set of
-- current guild names is carried from step to step.
WITH RECURSIVE req AS (
  SELECT row_number() OVER (ORDER BY seq) AS k, seq, old_name, new_name FROM guild_renames),
walk AS (
  SELECT CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS seq, CAST(NULL AS BOOLEAN) AS ok,
         (SELECT list(DISTINCT guildname) FROM guild) AS names
  UNION ALL
  SELECT r.k, r.seq, d.ok,
         CASE WHEN d.ok THEN list_append(list_filter(w.names, lambda x: x <> r.old_name), r.new_name)
              ELSE w.names END
  FROM walk w
  JOIN req r ON r.k = w.k + 1
  CROSS JOIN LATERAL (
    SELECT NOT list_contains(w.names, r.new_name) AND list_contains(w.names, r.old_name) AS ok) d)
SELECT seq, ok FROM walk WHERE k > 0
