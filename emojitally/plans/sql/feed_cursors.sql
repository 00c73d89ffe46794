-- Last like id and last reaction id on each author's first received page.
WITH owned AS (
  SELECT po.id AS post_id, po.user_id AS author_id
  FROM posts po JOIN topics t ON t.id = po.topic_id AND t.deleted_at IS NULL
  LEFT JOIN categories c ON c.id = t.category_id
  LEFT JOIN users u ON u.id = po.user_id
  WHERE po.user_id IS NOT NULL AND po.deleted_at IS NULL
    AND (NOT COALESCE(c.read_restricted, false) OR COALESCE(list_contains(u.category_grants, t.category_id), false))
), rows AS (
  SELECT o.author_id, 'reaction' AS source, ru.id, ru.created_at
  FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id AND r.reaction_users_count IS NOT NULL
  JOIN owned o ON o.post_id = ru.post_id
  UNION ALL
  SELECT o.author_id, 'like', pa.id, pa.created_at
  FROM post_actions pa JOIN owned o ON o.post_id = pa.post_id
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND NOT EXISTS (SELECT 1 FROM reaction_users ru WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id)
), page AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, source ASC, id DESC) AS rank
                 FROM rows) WHERE rank <= 20
)
SELECT author_id, arg_max(id, rank) FILTER (WHERE source = 'like') AS before_like_id,
       arg_max(id, rank) FILTER (WHERE source = 'reaction') AS before_reaction_user_id
FROM page GROUP BY author_id
