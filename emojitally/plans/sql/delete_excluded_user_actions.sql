-- Activity rows that belong to the trashed likes.
WITH tr AS (
  SELECT pa.* FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_value IN ('-1'))
), deleted AS (
  SELECT ua.* FROM user_actions ua
  WHERE (ua.action_type = 'LIKE' AND EXISTS (SELECT 1 FROM tr WHERE tr.post_id = ua.target_post_id
                                             AND tr.user_id = ua.acting_user_id))
     OR (ua.action_type = 'WAS_LIKED' AND EXISTS (SELECT 1 FROM tr JOIN posts po ON po.id = tr.post_id
                                                  WHERE tr.post_id = ua.target_post_id AND tr.user_id = ua.acting_user_id
                                                    AND po.user_id = ua.user_id))
)
SELECT id, action_type, user_id, acting_user_id, target_post_id FROM deleted
