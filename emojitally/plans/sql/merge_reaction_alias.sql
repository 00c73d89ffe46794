-- thumbsup renamed to +1; dropped where the post already has a +1 row.
SELECT r.id, r.post_id, CASE WHEN r.reaction_value = 'thumbsup' THEN '+1' ELSE r.reaction_value END AS reaction_value,
       r.reaction_users_count
FROM reactions r
WHERE NOT (COALESCE(r.reaction_value = 'thumbsup', false)
           AND EXISTS (SELECT 1 FROM reactions c WHERE c.post_id = r.post_id AND c.reaction_value = '+1'))
