-- Sign-ups whose country code is NULL, not 3 characters, or has a lowercase letter.
SELECT seq, country_code FROM player_signups
WHERE country_code IS NULL OR length(country_code) <> 3 OR regexp_matches(country_code, '\p{Ll}')
