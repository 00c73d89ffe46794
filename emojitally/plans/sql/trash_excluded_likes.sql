-- Live likes trashed because their member's reaction is excluded (X = -1).
WITH tr AS (
  SELECT pa.* FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_value IN ('-1'))
)
SELECT id, post_id, user_id, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS deleted_at FROM tr
