-- Missing LIKE and WAS_LIKED rows for backfilled and recovered likes.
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
), newua AS (
  SELECT action_type, user_id, acting_user_id, target_post_id, target_topic_id, min(created_at) AS created_at FROM (
    SELECT 'LIKE' AS action_type, l.user_id, l.user_id AS acting_user_id, l.post_id AS target_post_id,
           po.topic_id AS target_topic_id, l.created_at
    FROM (SELECT post_id, user_id, created_at FROM ins UNION ALL SELECT post_id, user_id, created_at FROM rec) l
    JOIN posts po ON po.id = l.post_id WHERE po.user_id IS NOT NULL
    UNION ALL
    SELECT 'WAS_LIKED', po.user_id, l.user_id, l.post_id, po.topic_id, l.created_at
    FROM (SELECT post_id, user_id, created_at FROM ins UNION ALL SELECT post_id, user_id, created_at FROM rec) l
    JOIN posts po ON po.id = l.post_id WHERE po.user_id IS NOT NULL
  ) x
  WHERE NOT EXISTS (SELECT 1 FROM user_actions ua WHERE ua.action_type = x.action_type AND ua.user_id = x.user_id
                    AND ua.acting_user_id = x.acting_user_id AND ua.target_post_id = x.target_post_id
                    AND ua.target_topic_id = x.target_topic_id)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT action_type, user_id, acting_user_id, target_post_id, target_topic_id, created_at FROM newua
