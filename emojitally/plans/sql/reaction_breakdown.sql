-- Stored reaction count per enabled emoji, 0 when unused.
SELECT e.v AS reaction_value, CAST(COALESCE(sum(r.reaction_users_count), 0) AS BIGINT) AS total
FROM (VALUES ('+1'), ('laughing'), ('open_mouth'), ('clap'), ('confetti_ball'), ('hugs')) e(v)
LEFT JOIN reactions r ON r.reaction_value = e.v
GROUP BY e.v
