-- Live likes whose member has no reaction record at all on the post.
SELECT pa.id, pa.post_id, pa.user_id, pa.created_at
FROM post_actions pa
WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM reaction_users ru WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id)
