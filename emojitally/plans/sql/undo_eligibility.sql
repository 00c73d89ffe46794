-- Reactions younger than the 10 minute undo window at the newest reaction's time.
SELECT id, user_id, post_id, created_at,
       COALESCE(created_at > (SELECT max(created_at) FROM reaction_users) - INTERVAL 10 MINUTE, false) AS can_undo
FROM reaction_users
