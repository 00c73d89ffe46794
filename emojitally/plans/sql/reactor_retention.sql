WITH active AS (
  SELECT DISTINCT user_id, date_trunc('month', created_at::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS month
  FROM (SELECT user_id, created_at FROM reaction_users
        UNION ALL SELECT user_id, created_at FROM post_actions WHERE post_action_type_id = 2)
  WHERE user_id IS NOT NULL
), members AS (
  SELECT user_id, month, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM active
), sizes AS (
  SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM members GROUP BY 1
), months AS (
  SELECT s.cohort_month, s.cohort_size, since.n AS months_since
  FROM sizes s, LATERAL (SELECT unnest(range(0, datediff('month', s.cohort_month, (SELECT max(month) FROM active)) + 1)) AS n) since
), counts AS (
  SELECT cohort_month, datediff('month', cohort_month, month) AS months_since, count(*) AS active FROM members GROUP BY 1, 2
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size, coalesce(active, 0) AS active,
       coalesce(active, 0)::DOUBLE / cohort_size AS share
FROM months LEFT JOIN counts USING (cohort_month, months_since)
