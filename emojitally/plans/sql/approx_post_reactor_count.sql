-- Exact distinct reactors per post; the estimate must stay within max(2, 5%) of it.
WITH u AS (
  SELECT post_id, user_id FROM post_actions WHERE post_action_type_id = 2 AND deleted_at IS NULL
  UNION
  SELECT r.post_id, ru.user_id FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
), c AS (
  SELECT post_id, count(DISTINCT user_id) AS n FROM u WHERE user_id IS NOT NULL GROUP BY post_id
)
SELECT p.id AS post_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS reaction_users_count
FROM posts p LEFT JOIN c ON c.post_id = p.id
