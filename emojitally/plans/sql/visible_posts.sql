-- Whether each member who reacted to or liked a post may still see it.
WITH pairs AS (
  SELECT DISTINCT user_id, post_id
  FROM (SELECT user_id, post_id FROM reaction_users UNION ALL SELECT user_id, post_id FROM post_actions)
  WHERE user_id IS NOT NULL AND post_id IS NOT NULL
)
SELECT p.user_id AS viewer_id, p.post_id,
       COALESCE(u.id IS NOT NULL AND u.deleted_at IS NULL
                AND po.id IS NOT NULL AND po.deleted_at IS NULL AND t.id IS NOT NULL AND t.deleted_at IS NULL
                AND (po.post_type <> 'whisper' OR COALESCE(u.sees_whispers, false))
                AND (NOT t.is_private OR EXISTS (SELECT 1 FROM topic_users tu
                                                 WHERE tu.topic_id = t.id AND tu.user_id = p.user_id AND tu.allowed))
                AND (NOT COALESCE(c.read_restricted, false) OR COALESCE(list_contains(u.category_grants, t.category_id), false)),
                false) AS visible
FROM pairs p
LEFT JOIN users u ON u.id = p.user_id
LEFT JOIN posts po ON po.id = p.post_id
LEFT JOIN topics t ON t.id = po.topic_id
LEFT JOIN categories c ON c.id = t.category_id
