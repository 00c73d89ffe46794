-- Like totals of affected topics from recounted (affected) or stored (other) post counts.
WITH ins AS (
  SELECT post_id, user_id, created_at, updated_at FROM (
    SELECT ru.*, row_number() OVER (PARTITION BY ru.post_id, ru.user_id ORDER BY ru.id) AS n
    FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
    WHERE r.reaction_value NOT IN ('-1') AND ru.post_id IS NOT NULL AND ru.user_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM post_actions pa WHERE pa.post_id = ru.post_id AND pa.user_id = ru.user_id
                      AND pa.post_action_type_id = 2)) WHERE n = 1
), rec AS (
  SELECT pa.* FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NOT NULL
    AND EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_value NOT IN ('-1'))
), tr AS (
  SELECT pa.* FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_value IN ('-1'))
), changed AS (
  SELECT post_id, user_id FROM ins UNION ALL SELECT post_id, user_id FROM rec UNION ALL SELECT post_id, user_id FROM tr
), live_after AS (
  SELECT post_id, user_id FROM post_actions pa
  WHERE pa.post_action_type_id = 2
    AND ((pa.deleted_at IS NULL AND pa.id NOT IN (SELECT id FROM tr)) OR pa.id IN (SELECT id FROM rec))
  UNION ALL SELECT post_id, user_id FROM ins
),
affected AS (SELECT DISTINCT post_id FROM changed WHERE post_id IN (SELECT id FROM posts)),
counts AS (SELECT a.post_id, (SELECT count(*) FROM live_after l WHERE l.post_id = a.post_id) AS n FROM affected a),
topics_hit AS (SELECT DISTINCT po.topic_id FROM affected a JOIN posts po ON po.id = a.post_id)
SELECT po.topic_id, CAST(sum(COALESCE(c.n, po.like_count, 0)) AS BIGINT) AS like_count
FROM posts po LEFT JOIN counts c ON c.post_id = po.id
WHERE po.topic_id IN (SELECT topic_id FROM topics_hit) AND po.topic_id IN (SELECT id FROM topics)
GROUP BY po.topic_id
