-- Outcome of each account closure request: a player id's first request
-- succeeds when the player exists, leads no guild and has no rating row.
WITH first AS (SELECT p_id, min(seq) AS seq FROM account_closures GROUP BY p_id)
SELECT c.seq,
       (c.seq = f.seq
        AND c.p_id IN (SELECT id FROM player)
        AND c.p_id NOT IN (SELECT leader FROM guild WHERE leader IS NOT NULL)
        AND c.p_id NOT IN (SELECT p_id FROM player_ratings WHERE p_id IS NOT NULL)) AS ok
FROM account_closures c JOIN first f ON f.p_id = c.p_id
