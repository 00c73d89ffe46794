-- Distinct live likers of a post who left no reaction record on it.
SELECT DISTINCT pa.post_id, pa.user_id
FROM post_actions pa
WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM reaction_users ru WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id)
