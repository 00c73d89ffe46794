-- Integrity findings in the stored reaction tables.
WITH j AS (SELECT ru.*, r.id AS r_id, r.post_id AS r_post_id, r.reaction_value
           FROM reaction_users ru LEFT JOIN reactions r ON r.id = ru.reaction_id),
     rc AS (SELECT reaction_id, count(*) AS n FROM reaction_users GROUP BY reaction_id)
SELECT 'duplicate_reaction' AS "check",
       concat_ws('|', COALESCE(CAST(post_id AS VARCHAR), ''), COALESCE(CAST(reaction_type AS VARCHAR), ''),
                 COALESCE(reaction_value, '')) AS key, count(*) AS n
FROM reactions GROUP BY post_id, reaction_type, reaction_value HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_reaction_user', concat_ws('|', COALESCE(CAST(reaction_id AS VARCHAR), ''),
       COALESCE(CAST(user_id AS VARCHAR), '')), count(*)
FROM reaction_users GROUP BY reaction_id, user_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_user_post', concat_ws('|', COALESCE(CAST(user_id AS VARCHAR), ''),
       COALESCE(CAST(post_id AS VARCHAR), '')), count(*)
FROM reaction_users GROUP BY user_id, post_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_reaction_user', CAST(id AS VARCHAR), 1 FROM j WHERE r_id IS NULL
UNION ALL
SELECT 'post_mismatch', CAST(id AS VARCHAR), 1 FROM j WHERE r_id IS NOT NULL AND post_id IS DISTINCT FROM r_post_id
UNION ALL
SELECT 'stale_count', CAST(r.id AS VARCHAR), COALESCE(rc.n, 0)
FROM reactions r LEFT JOIN rc ON rc.reaction_id = r.id
WHERE (r.reaction_users_count IS NOT NULL AND r.reaction_users_count <> COALESCE(rc.n, 0))
   OR (r.reaction_users_count IS NULL AND COALESCE(rc.n, 0) > 0)
UNION ALL
SELECT DISTINCT 'missing_like', concat_ws('|', COALESCE(CAST(j.user_id AS VARCHAR), ''),
       COALESCE(CAST(j.post_id AS VARCHAR), '')), 1
FROM j WHERE j.r_id IS NOT NULL AND j.reaction_value IS NOT NULL AND j.reaction_value <> 'heart'
  AND j.reaction_value NOT IN ('-1')
  AND NOT EXISTS (SELECT 1 FROM post_actions pa WHERE pa.post_id = j.post_id AND pa.user_id = j.user_id
                  AND pa.post_action_type_id = 2 AND pa.deleted_at IS NULL)
