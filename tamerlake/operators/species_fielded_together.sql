-- Pairs of species in one player's team: their players, and how far above independent choice that is.
WITH fielded AS (
  SELECT DISTINCT p_id, l_id FROM owned_monsters WHERE in_team AND l_id IN (SELECT id FROM species)
), users AS (
  SELECT l_id, count(*) AS n FROM fielded GROUP BY l_id
), pairs AS (
  SELECT a.l_id AS species_a, b.l_id AS species_b, count(*) AS players
  FROM fielded a JOIN fielded b ON a.p_id IS NOT DISTINCT FROM b.p_id AND a.l_id < b.l_id
  GROUP BY 1, 2
)
SELECT species_a, species_b, players,
       players * (SELECT count(*) FROM (SELECT DISTINCT p_id FROM fielded)) / (ua.n * ub.n) AS lift
FROM pairs JOIN users ua ON ua.l_id = species_a JOIN users ub ON ub.l_id = species_b
