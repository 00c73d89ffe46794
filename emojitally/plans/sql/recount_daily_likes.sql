-- The new given_daily_likes: affected members rebuilt per UTC day from activity, others unchanged.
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
), tr AS (  -- what the steps before left live, for a member who also holds an excluded reaction
  SELECT pa.post_id, pa.user_id FROM (
    SELECT post_id, user_id FROM post_actions WHERE post_action_type_id = 2 AND deleted_at IS NULL
    UNION ALL SELECT post_id, user_id FROM ins UNION ALL SELECT post_id, user_id FROM rec) pa
  WHERE EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_value IN ('-1'))
), changed AS (
  SELECT post_id, user_id FROM ins UNION ALL SELECT post_id, user_id FROM rec UNION ALL SELECT post_id, user_id FROM tr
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
), activity AS (
  SELECT action_type, user_id, created_at FROM (
    SELECT action_type, user_id, acting_user_id, target_post_id, created_at FROM user_actions
    UNION ALL SELECT action_type, user_id, acting_user_id, target_post_id, created_at FROM newua) ua
  WHERE NOT COALESCE(
    (ua.action_type = 'LIKE' AND EXISTS (SELECT 1 FROM tr WHERE tr.post_id = ua.target_post_id
                                         AND tr.user_id = ua.acting_user_id))
    OR (ua.action_type = 'WAS_LIKED' AND EXISTS (SELECT 1 FROM tr JOIN posts po ON po.id = tr.post_id
                                                 WHERE tr.post_id = ua.target_post_id AND tr.user_id = ua.acting_user_id
                                                   AND po.user_id = ua.user_id)), false)
), actors AS (SELECT DISTINCT user_id FROM changed WHERE user_id IS NOT NULL),
authors AS (SELECT DISTINCT po.user_id FROM changed ch JOIN posts po ON po.id = ch.post_id WHERE po.user_id IS NOT NULL),
touched AS (SELECT user_id FROM actors UNION SELECT user_id FROM authors)
SELECT user_id, given_date, likes_given FROM given_daily_likes WHERE user_id NOT IN (SELECT user_id FROM touched)
UNION ALL
SELECT user_id, CAST(timezone('UTC', created_at) AS DATE) AS given_date, count(*) AS likes_given
FROM activity WHERE action_type = 'LIKE' AND user_id IN (SELECT user_id FROM touched)
GROUP BY 1, 2
