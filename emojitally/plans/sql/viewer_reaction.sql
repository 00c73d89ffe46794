-- Each member's shown choice per post: known counted emoji (smallest emoji row id), else heart for a live like.
WITH newest AS (
  SELECT max(c) AS t FROM (SELECT created_at AS c FROM reaction_users UNION ALL SELECT created_at FROM post_actions)
), rx AS (
  SELECT r.post_id, ru.user_id, r.reaction_value, ru.created_at,
         row_number() OVER (PARTITION BY r.post_id, ru.user_id ORDER BY r.id, ru.id) AS n
  FROM reactions r JOIN reaction_users ru ON ru.reaction_id = r.id
  WHERE r.reaction_users_count IS NOT NULL AND r.reaction_value IS NOT NULL AND r.reaction_value NOT IN ('otter')
), lk AS (
  SELECT post_id, user_id, max(created_at) AS at FROM post_actions
  WHERE post_action_type_id = 2 AND deleted_at IS NULL GROUP BY post_id, user_id
)
SELECT COALESCE(rx.post_id, lk.post_id) AS post_id, COALESCE(rx.user_id, lk.user_id) AS user_id,
       COALESCE(rx.reaction_value, 'heart') AS reaction_value, 'emoji' AS type,
       COALESCE(COALESCE(rx.created_at, lk.at) > (SELECT t FROM newest) - INTERVAL 10 MINUTE, false) AS can_undo
FROM (SELECT * FROM rx WHERE n = 1) rx
FULL OUTER JOIN lk ON rx.post_id = lk.post_id AND rx.user_id = lk.user_id
WHERE COALESCE(rx.post_id, lk.post_id) IS NOT NULL AND COALESCE(rx.user_id, lk.user_id) IS NOT NULL
