-- Each member's earliest reaction on a live regular post in a live, public, unrestricted topic.
WITH eligible AS (
  SELECT po.id FROM posts po JOIN topics t ON t.id = po.topic_id
  LEFT JOIN categories c ON c.id = t.category_id
  WHERE po.deleted_at IS NULL AND po.post_type = 'regular' AND t.deleted_at IS NULL AND NOT t.is_private
    AND NOT COALESCE(c.read_restricted, false)
), ranked AS (
  SELECT ru.user_id, ru.created_at, ru.post_id,
         row_number() OVER (PARTITION BY ru.user_id ORDER BY ru.created_at, ru.id) AS n
  FROM reaction_users ru WHERE ru.post_id IN (SELECT id FROM eligible) AND ru.user_id IS NOT NULL
)
SELECT user_id, created_at AS granted_at, post_id FROM ranked WHERE n = 1
