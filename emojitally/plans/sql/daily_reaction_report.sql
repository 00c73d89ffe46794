-- Every UTC day of 2023-2024: like_count (plain likes by rule valid plus heart reactions) and one count per enabled emoji.
WITH rx AS (
  SELECT CAST(timezone('UTC', ru.created_at) AS DATE) AS day, r.reaction_value
  FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
  WHERE r.reaction_users_count IS NOT NULL
), lk AS (
  SELECT CAST(timezone('UTC', pa.created_at) AS DATE) AS day, 'heart' AS reaction_value
  FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND NOT EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                    WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id
                      AND r.reaction_value IN ('heart', '+1', 'laughing', 'open_mouth', 'clap', 'confetti_ball', 'hugs'))
), c AS (
  SELECT day, reaction_value, count(*) AS n FROM (SELECT * FROM rx UNION ALL SELECT * FROM lk) GROUP BY 1, 2
), spine AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
)
SELECT s.day,
       CAST(COALESCE(sum(n) FILTER (WHERE reaction_value = 'heart'), 0) AS BIGINT) AS like_count,
       CAST(COALESCE(sum(n) FILTER (WHERE reaction_value = '+1'), 0) AS BIGINT) AS "+1_count",
       CAST(COALESCE(sum(n) FILTER (WHERE reaction_value = 'laughing'), 0) AS BIGINT) AS laughing_count,
       CAST(COALESCE(sum(n) FILTER (WHERE reaction_value = 'open_mouth'), 0) AS BIGINT) AS open_mouth_count,
       CAST(COALESCE(sum(n) FILTER (WHERE reaction_value = 'clap'), 0) AS BIGINT) AS clap_count,
       CAST(COALESCE(sum(n) FILTER (WHERE reaction_value = 'confetti_ball'), 0) AS BIGINT) AS confetti_ball_count,
       CAST(COALESCE(sum(n) FILTER (WHERE reaction_value = 'hugs'), 0) AS BIGINT) AS hugs_count
FROM spine s LEFT JOIN c ON c.day = s.day
GROUP BY s.day
