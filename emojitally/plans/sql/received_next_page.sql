-- The second page of each received feed: rows below the last like id and the last reaction id of the first.
WITH owned AS (
  SELECT po.id AS post_id, po.user_id AS author_id
  FROM posts po JOIN topics t ON t.id = po.topic_id AND t.deleted_at IS NULL
  LEFT JOIN categories c ON c.id = t.category_id
  LEFT JOIN users u ON u.id = po.user_id
  WHERE po.user_id IS NOT NULL AND po.deleted_at IS NULL
    AND (NOT COALESCE(c.read_restricted, false) OR COALESCE(list_contains(u.category_grants, t.category_id), false))
), rows AS (
  SELECT o.author_id, 'reaction' AS source, ru.id, ru.user_id AS actor_id, ru.post_id, r.reaction_value, ru.created_at
  FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id AND r.reaction_users_count IS NOT NULL
  JOIN owned o ON o.post_id = ru.post_id
  UNION ALL
  SELECT o.author_id, 'like', pa.id, pa.user_id, pa.post_id, 'heart', pa.created_at
  FROM post_actions pa JOIN owned o ON o.post_id = pa.post_id
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND NOT EXISTS (SELECT 1 FROM reaction_users ru WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, source ASC, id DESC) AS rank FROM rows
), cursors AS (
  SELECT author_id, arg_max(id, rank) FILTER (source = 'like') AS like_id,
         arg_max(id, rank) FILTER (source = 'reaction') AS reaction_id
  FROM ranked WHERE rank <= 20 GROUP BY author_id
), again AS (
  SELECT r.*, row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, source ASC, id DESC) AS rank
  FROM rows r JOIN cursors c USING (author_id)
  WHERE (source = 'like' AND (like_id IS NULL OR id < like_id))
     OR (source = 'reaction' AND (reaction_id IS NULL OR id < reaction_id))
)
SELECT author_id, CAST(rank AS INTEGER) AS rank, source, id, actor_id, post_id, reaction_value, created_at
FROM again WHERE rank <= 20
