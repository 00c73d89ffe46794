-- Reaction users joined to their emoji rows; orphans dropped.
SELECT ru.id, ru.reaction_id, ru.user_id, ru.post_id, r.post_id AS reaction_post_id, r.reaction_value,
       r.reaction_users_count, ru.created_at
FROM reaction_users ru JOIN reactions r ON r.id = ru.reaction_id
