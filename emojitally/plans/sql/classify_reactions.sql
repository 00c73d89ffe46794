-- Kind of each emoji row under the site settings (M heart, X -1, C the enabled reactions).
SELECT id, post_id, reaction_value,
       CASE WHEN reaction_value = 'heart' THEN 'main'
            WHEN reaction_value IN ('-1') THEN 'excluded'
            WHEN reaction_value IN ('+1', 'laughing', 'open_mouth', 'clap', 'confetti_ball', 'hugs') THEN 'counting'
            ELSE 'retired' END AS kind,
       COALESCE(reaction_value IN ('heart', '+1', 'laughing', 'open_mouth', 'clap', 'confetti_ball', 'hugs'), false) AS is_valid
FROM reactions
