-- Distinct players keeping each species in the team or favourites.
SELECT s.id, s.name, s.rarity, CAST(count(DISTINCT o.p_id) AS INTEGER) AS popularity_count
FROM species s JOIN owned_monsters o ON o.l_id = s.id
WHERE o.in_team OR o.fav
GROUP BY s.id, s.name, s.rarity
