-- Per post and emoji: stored counts of known emoji plus plain likes under heart, ranked.
WITH plain AS (
  SELECT pa.post_id FROM post_actions pa
  WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
    AND NOT EXISTS (SELECT 1 FROM reactions r JOIN reaction_users ru ON ru.reaction_id = r.id
                    WHERE r.post_id = pa.post_id AND ru.user_id = pa.user_id AND r.reaction_users_count IS NOT NULL
                      AND r.reaction_value IS NOT NULL AND r.reaction_value NOT IN ('otter')
                      AND r.reaction_value NOT IN ('-1'))
), entries AS (
  SELECT post_id, reaction_value, reaction_users_count AS n FROM reactions
  WHERE reaction_users_count IS NOT NULL AND reaction_value IS NOT NULL AND reaction_value NOT IN ('otter')
  UNION ALL
  SELECT post_id, 'heart', 1 FROM plain
), summed AS (
  SELECT post_id, reaction_value, CAST(sum(n) AS BIGINT) AS count FROM entries WHERE post_id IS NOT NULL GROUP BY post_id, reaction_value
)
SELECT post_id, reaction_value, 'emoji' AS type, count,
       CAST(row_number() OVER (PARTITION BY post_id ORDER BY count DESC, reaction_value ASC) AS INTEGER) AS rank
FROM summed
