-- The missing like behind each liking reaction that has no like row at all (X = -1).
WITH ins AS (
  SELECT post_id, user_id, created_at, updated_at FROM (
    SELECT ru.*, row_number() OVER (PARTITION BY ru.post_id, ru.user_id ORDER BY ru.id) AS n
    FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
    WHERE r.reaction_value NOT IN ('-1') AND ru.post_id IS NOT NULL AND ru.user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM post_actions pa WHERE pa.post_id = ru.post_id AND pa.user_id = ru.user_id
                      AND pa.post_action_type_id = 2)) WHERE n = 1
)
SELECT post_id, user_id, 2 AS post_action_type_id, created_at, updated_at FROM ins
