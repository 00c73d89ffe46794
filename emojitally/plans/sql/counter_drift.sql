-- Stored counters that disagree with a recount.
WITH pl AS (SELECT post_id AS id, count(*) AS n FROM post_actions
            WHERE post_action_type_id = 2 AND deleted_at IS NULL GROUP BY post_id),
     ts AS (SELECT topic_id AS id, sum(COALESCE(like_count, 0)) AS n FROM posts GROUP BY topic_id),
     ug AS (SELECT user_id AS id, count(*) AS n FROM user_actions WHERE action_type = 'LIKE' GROUP BY user_id),
     ur AS (SELECT user_id AS id, count(*) AS n FROM user_actions WHERE action_type = 'WAS_LIKED' GROUP BY user_id),
     rc AS (SELECT reaction_id AS id, count(*) AS n FROM reaction_users GROUP BY reaction_id),
     cmp AS (
       SELECT 'post_like_count' AS counter, p.id, p.like_count AS stored, COALESCE(pl.n, 0) AS actual
       FROM posts p LEFT JOIN pl ON pl.id = p.id
       UNION ALL SELECT 'topic_like_count', t.id, t.like_count, COALESCE(ts.n, 0) FROM topics t LEFT JOIN ts ON ts.id = t.id
       UNION ALL SELECT 'user_likes_given', u.id, u.likes_given, COALESCE(ug.n, 0) FROM users u LEFT JOIN ug ON ug.id = u.id
       UNION ALL SELECT 'user_likes_received', u.id, u.likes_received, COALESCE(ur.n, 0) FROM users u LEFT JOIN ur ON ur.id = u.id
       UNION ALL SELECT 'reaction_users_count', r.id, r.reaction_users_count, COALESCE(rc.n, 0)
       FROM reactions r LEFT JOIN rc ON rc.id = r.id)
SELECT counter, id, stored, CAST(actual AS BIGINT) AS actual FROM cmp
WHERE (stored IS NULL AND NOT (counter = 'reaction_users_count' AND actual = 0)) OR stored <> actual
