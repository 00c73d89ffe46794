-- Emoji-row user counts recomputed; NULL stays NULL when there are no users.
SELECT r.id, r.post_id, r.reaction_value,
       CASE WHEN c.n IS NULL AND r.reaction_users_count IS NULL THEN NULL ELSE COALESCE(c.n, 0) END AS reaction_users_count,
       r.reaction_users_count AS stored_count
FROM reactions r LEFT JOIN (SELECT reaction_id, count(*) AS n FROM reaction_users GROUP BY reaction_id) c ON c.reaction_id = r.id
