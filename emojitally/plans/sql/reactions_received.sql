-- First page (20) of each author's received reactions in categories they may read.
WITH owned AS (
  SELECT po.id AS post_id, po.user_id AS author_id
  FROM posts po JOIN topics t ON t.id = po.topic_id AND t.deleted_at IS NULL
  LEFT JOIN categories c ON c.id = t.category_id
  LEFT JOIN users u ON u.id = po.user_id
  WHERE po.user_id IS NOT NULL AND po.deleted_at IS NULL
    AND (NOT COALESCE(c.read_restricted, false) OR COALESCE(list_contains(u.category_grants, t.category_id), false))
), cand AS (
  SELECT o.author_id, ru.id, ru.user_id AS actor_id, ru.post_id, r.reaction_value, ru.created_at
  FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id AND r.reaction_users_count IS NOT NULL
  JOIN owned o ON o.post_id = ru.post_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, id DESC) AS rank FROM cand
)
SELECT author_id, CAST(rank AS INTEGER) AS rank, id AS reaction_user_id, actor_id, post_id, reaction_value, created_at
FROM ranked WHERE rank <= 20
