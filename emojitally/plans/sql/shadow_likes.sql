-- Live likes paired with the counting reaction of the same member on the post.
SELECT pa.post_id, pa.id AS post_action_id, pa.user_id, ru.id AS reaction_user_id, r.reaction_value
FROM post_actions pa
JOIN reaction_users ru ON ru.post_id = pa.post_id AND ru.user_id = pa.user_id
JOIN reactions r ON r.id = ru.reaction_id
WHERE pa.post_action_type_id = 2 AND pa.deleted_at IS NULL
  AND r.reaction_value IN ('+1', 'laughing', 'open_mouth', 'clap', 'confetti_ball', 'hugs')
