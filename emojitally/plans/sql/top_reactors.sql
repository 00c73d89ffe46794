-- Per post and emoji: total and the 27 newest members; heart merges plain likes (rule resolved).
WITH plain AS (
  SELECT pa.* FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND NOT EXISTS (SELECT 1 FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
                    WHERE ru.post_id = pa.post_id AND ru.user_id = pa.user_id)
), members AS (
  SELECT r.post_id, r.reaction_value, ru.user_id, ru.created_at, ru.id AS member_id
  FROM reactions r JOIN reaction_users ru ON ru.reaction_id = r.id
  WHERE r.reaction_users_count IS NOT NULL
  UNION ALL
  SELECT post_id, 'heart', user_id, created_at, id FROM plain
), totals AS (
  SELECT post_id, reaction_value, sum(n) AS count FROM (
    SELECT post_id, reaction_value, reaction_users_count AS n FROM reactions WHERE reaction_users_count IS NOT NULL
    UNION ALL SELECT post_id, 'heart', 1 FROM plain) GROUP BY post_id, reaction_value
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id, reaction_value ORDER BY created_at DESC, member_id DESC) AS rank
  FROM members
)
SELECT k.post_id, k.reaction_value, CAST(t.count AS BIGINT) AS count, CAST(k.rank AS INTEGER) AS rank, k.user_id,
       u.username, u.name, u.avatar_template, k.created_at
FROM ranked k
LEFT JOIN totals t ON t.post_id = k.post_id AND t.reaction_value = k.reaction_value
LEFT JOIN users u ON u.id = k.user_id
WHERE k.rank <= 27 AND k.post_id IS NOT NULL AND k.reaction_value IS NOT NULL
