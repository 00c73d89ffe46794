-- Live likes not represented by a counted, known, non-excluded emoji of the same member on the post.
SELECT pa.id, pa.post_id, pa.user_id, pa.created_at
FROM post_actions pa
WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM reactions r JOIN reaction_users ru ON ru.reaction_id = r.id
                  WHERE r.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_users_count IS NOT NULL
                    AND r.reaction_value IS NOT NULL AND r.reaction_value NOT IN ('otter')
                    AND r.reaction_value NOT IN ('-1'))
