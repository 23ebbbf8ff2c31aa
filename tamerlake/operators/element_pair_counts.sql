-- Used species-player pairs per element, all eight elements.
WITH pairs AS (SELECT DISTINCT l_id, p_id FROM owned_monsters WHERE in_team OR fav),
e(element) AS (VALUES ('Water'), ('Fire'), ('Air'), ('Earth'), ('Ice'), ('Electric'), ('Light'), ('Dark'))
SELECT e.element,
       CAST((SELECT count(*) FROM pairs JOIN species s ON s.id = pairs.l_id
             WHERE s.element1 = e.element OR s.element2 = e.element) AS INTEGER) AS popularity_count
FROM e
