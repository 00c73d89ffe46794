-- Trashed likes restored because a reaction outside X stands behind them.
WITH rec AS (
  SELECT pa.* FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_value NOT IN ('-1'))
)
SELECT id, post_id, user_id, created_at, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS updated_at, CAST(NULL AS TIMESTAMPTZ) AS deleted_at,
       CAST(NULL AS BIGINT) AS deleted_by_id
FROM rec
