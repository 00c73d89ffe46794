-- Emoji rows whose emoji is still in the catalogue (otter was deleted).
SELECT id, post_id, reaction_value, reaction_users_count
FROM reactions
WHERE reaction_value IS NOT NULL AND reaction_value NOT IN ('otter')
