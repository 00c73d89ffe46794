-- Heart emoji rows with a count lose their users and get a NULL count.
WITH c AS (SELECT reaction_id, count(*) AS n FROM reaction_users GROUP BY reaction_id)
SELECT r.id, r.post_id, r.reaction_value,
       CASE WHEN r.reaction_value = 'heart' AND r.reaction_users_count IS NOT NULL THEN NULL
            ELSE r.reaction_users_count END AS reaction_users_count,
       CAST(CASE WHEN r.reaction_value = 'heart' AND r.reaction_users_count IS NOT NULL THEN COALESCE(c.n, 0)
                 ELSE 0 END AS BIGINT) AS removed_users
FROM reactions r LEFT JOIN c ON c.reaction_id = r.id
