-- Per first active month and months since: the cohort's players, and those active again.
WITH active AS (
  SELECT DISTINCT p_id, year * 12 + month - 1 AS month_no
  FROM player_ratings
  WHERE monthly_rating > 0 AND month BETWEEN 1 AND 12 AND p_id IN (SELECT id FROM player)
), cohorts AS (
  SELECT p_id, min(month_no) AS start FROM active GROUP BY p_id
), sizes AS (
  SELECT start, count(*) AS cohort_size FROM cohorts GROUP BY start
), grid AS (
  SELECT start, cohort_size, unnest(range((SELECT max(month_no) FROM active) - start + 1)) AS months_later FROM sizes
), returns AS (
  SELECT c.start, a.month_no - c.start AS months_later, count(*) AS players
  FROM cohorts c JOIN active a ON a.p_id = c.p_id
  GROUP BY 1, 2
)
SELECT CAST(g.start // 12 AS INTEGER) AS cohort_year, CAST(g.start % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(g.months_later AS INTEGER) AS months_later, g.cohort_size,
       coalesce(r.players, 0) AS active_players, coalesce(r.players, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN returns r ON r.start = g.start AND r.months_later = g.months_later
