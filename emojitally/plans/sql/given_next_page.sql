-- The second page of each member's given reactions: rows with ids below the last one on the first page.
WITH cand AS (
  SELECT ru.user_id, ru.id, ru.post_id, po.topic_id, r.reaction_value, ru.created_at
  FROM reaction_users ru
  JOIN reactions r ON r.id = ru.reaction_id AND r.reaction_users_count IS NOT NULL
  JOIN posts po ON po.id = ru.post_id AND po.deleted_at IS NULL
  JOIN topics t ON t.id = po.topic_id AND t.deleted_at IS NULL
  JOIN users u ON u.id = ru.user_id AND u.deleted_at IS NULL
  LEFT JOIN categories c ON c.id = t.category_id
  WHERE EXISTS (SELECT 1 FROM posts fp WHERE fp.topic_id = po.topic_id AND fp.post_number = 1)
    AND (po.post_type <> 'whisper' OR COALESCE(u.sees_whispers, false))
    AND (NOT t.is_private OR EXISTS (SELECT 1 FROM topic_users tu
                                     WHERE tu.topic_id = t.id AND tu.user_id = ru.user_id AND tu.allowed))
    AND (NOT COALESCE(c.read_restricted, false) OR COALESCE(list_contains(u.category_grants, t.category_id), false))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank FROM cand
), cursors AS (
  SELECT user_id, arg_max(id, rank) AS last_id FROM ranked WHERE rank <= 20 GROUP BY user_id
), again AS (
  SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank
  FROM cand c JOIN cursors USING (user_id) WHERE id < last_id
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, id AS reaction_user_id, post_id, topic_id, reaction_value, created_at
FROM again WHERE rank <= 20
