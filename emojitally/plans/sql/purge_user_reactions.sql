-- Emoji rows recounted after removing the reaction users of deleted members.
WITH kept AS (
  SELECT ru.* FROM reaction_users ru
  WHERE ru.user_id IS NULL OR ru.user_id NOT IN (SELECT id FROM users WHERE deleted_at IS NOT NULL)
), c AS (SELECT reaction_id, count(*) AS n FROM kept GROUP BY reaction_id)
SELECT r.id, r.post_id, r.reaction_value,
       CASE WHEN COALESCE(c.n, 0) = 0 AND r.reaction_users_count IS NULL THEN NULL ELSE COALESCE(c.n, 0) END
         AS reaction_users_count
FROM reactions r LEFT JOIN c ON c.reaction_id = r.id
