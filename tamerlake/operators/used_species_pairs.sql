-- Distinct species-player pairs with a copy in the team or favourited.
SELECT DISTINCT l_id, p_id FROM owned_monsters WHERE in_team OR fav
