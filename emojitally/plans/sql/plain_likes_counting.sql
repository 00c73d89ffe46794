-- Live likes that are not the shadow of a known emoji reaction in C.
SELECT pa.id, pa.post_id, pa.user_id, pa.created_at
FROM post_actions pa
WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM reactions r JOIN reaction_users ru ON ru.reaction_id = r.id
                  WHERE r.post_id = pa.post_id AND ru.user_id = pa.user_id
                    AND r.reaction_value IN ('+1', 'laughing', 'open_mouth', 'clap', 'confetti_ball', 'hugs')
                    AND r.reaction_value NOT IN ('otter'))
