-- Per UTC day in 2023-2024 and reaction value: reactions on counted emoji rows; heart adds plain likes (rule valid).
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
)
SELECT day, reaction_value, count(*) AS count
FROM (SELECT * FROM rx UNION ALL SELECT * FROM lk)
WHERE day BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
GROUP BY day, reaction_value
