-- Activity rows whose actor has no reaction on the target post.
SELECT id, action_type, user_id, acting_user_id, target_post_id, created_at
FROM user_actions ua
WHERE NOT EXISTS (SELECT 1 FROM reaction_users ru
                  WHERE ru.post_id = ua.target_post_id AND ru.user_id = ua.acting_user_id)
