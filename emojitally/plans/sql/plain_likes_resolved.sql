-- Live likes whose member has no reaction on the post that resolves to any emoji row.
SELECT pa.id, pa.post_id, pa.user_id, pa.created_at
FROM post_actions pa
WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                  WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id)
