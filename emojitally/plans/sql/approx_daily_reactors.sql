-- Exact distinct members and clicks per UTC day over accepted clicks (the estimate's target).
WITH firsts AS (
  SELECT event_id, ts, received_at, user_id, post_id, reaction_value, client FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                    ORDER BY received_at NULLS LAST, user_id NULLS LAST, reaction_value NULLS LAST, client NULLS LAST, post_id NULLS LAST, ts NULLS LAST) AS n FROM reaction_toggles) WHERE n = 1
), checked AS (
  SELECT f.*, CASE
         WHEN f.user_id IS NULL OR u.id IS NULL OR u.deleted_at IS NOT NULL THEN 'no_user'
         WHEN po.id IS NULL OR po.deleted_at IS NOT NULL OR t.deleted_at IS NOT NULL THEN 'no_post'
         WHEN (po.post_type = 'whisper' AND NOT COALESCE(u.sees_whispers, false))
           OR (COALESCE(t.is_private, false) AND NOT EXISTS (SELECT 1 FROM topic_users tu WHERE tu.topic_id = t.id
                                                             AND tu.user_id = f.user_id AND tu.allowed))
           OR (COALESCE(c.read_restricted, false)
               AND NOT COALESCE(list_contains(u.category_grants, t.category_id), false)) THEN 'not_visible'
         WHEN f.reaction_value IS NULL OR f.reaction_value NOT IN ('heart', '+1', 'laughing', 'open_mouth', 'clap', 'confetti_ball', 'hugs') THEN 'invalid_value'
       END AS reject_reason
  FROM firsts f
  LEFT JOIN users u ON u.id = f.user_id
LEFT JOIN posts po ON po.id = f.post_id
LEFT JOIN topics t ON t.id = po.topic_id
LEFT JOIN categories c ON c.id = t.category_id
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT user_id) AS reactors, count(*) AS clicks
FROM checked WHERE reject_reason IS NULL GROUP BY 1
