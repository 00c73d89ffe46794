-- The latest choice of each member on each post, after renaming thumbsup and dropping what cannot be kept.
WITH emoji AS (
  SELECT id, post_id, CASE WHEN reaction_value = 'thumbsup' THEN '+1' ELSE reaction_value END AS reaction_value
  FROM reactions r
  WHERE reaction_value IS DISTINCT FROM 'thumbsup'
     OR NOT EXISTS (SELECT 1 FROM reactions o WHERE o.post_id = r.post_id AND o.reaction_value = '+1')
), choices AS (
  SELECT ru.id, ru.user_id, e.post_id, e.reaction_value, ru.created_at,
         row_number() OVER (PARTITION BY ru.user_id, e.post_id ORDER BY ru.created_at DESC NULLS LAST, ru.id DESC) AS n
  FROM reaction_users ru JOIN emoji e ON e.id = ru.reaction_id
  WHERE ru.user_id IS NOT NULL AND e.post_id IS NOT NULL AND e.reaction_value IS NOT NULL
    AND ru.user_id NOT IN (SELECT id FROM users WHERE deleted_at IS NOT NULL AND id IS NOT NULL)
)
SELECT id, user_id, post_id, reaction_value, created_at FROM choices WHERE n = 1
