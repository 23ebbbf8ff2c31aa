-- One row per guild id and month from its first rated month to its last, with the run of rated months.
WITH rated AS (
  SELECT DISTINCT g_id, year * 12 + month - 1 AS month_no, monthly_rating, all_time_rating
  FROM guild_ratings
  WHERE month BETWEEN 1 AND 12
  QUALIFY id = max(id) OVER (PARTITION BY g_id, year, month)
), runs AS (
  SELECT *, month_no - row_number() OVER (PARTITION BY g_id ORDER BY month_no) AS run FROM rated
), streaks AS (
  SELECT *, row_number() OVER (PARTITION BY g_id, run ORDER BY month_no) AS streak FROM runs
), months AS (
  SELECT g_id, unnest(range(first_at, last_at + 1)) AS month_no
  FROM (SELECT g_id, min(month_no) AS first_at, max(month_no) AS last_at FROM rated GROUP BY g_id)
)
SELECT m.g_id, CAST(m.month_no // 12 AS INTEGER) AS year, CAST(m.month_no % 12 + 1 AS INTEGER) AS month,
       s.monthly_rating, s.all_time_rating, CAST(coalesce(s.streak, 0) AS INTEGER) AS streak
FROM months m LEFT JOIN streaks s ON s.g_id = m.g_id AND s.month_no = m.month_no
