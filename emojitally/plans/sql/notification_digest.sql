-- Label, description and icon of each reaction notification payload.
WITH p AS (
  SELECT id, user_id, ok,
         COALESCE(json_extract_string(data, '$.display_username'), json_extract_string(data, '$.username')) AS u,
         json_extract_string(data, '$.username2') AS u2,
         TRY_CAST(json_extract_string(data, '$.count') AS BIGINT) AS c,
         json_extract_string(data, '$.topic_title') AS title,
         json_extract_string(data, '$.reaction_icon') AS icon
  FROM (SELECT id, user_id, json_valid(data) AS ok, CASE WHEN json_valid(data) THEN data END AS data
        FROM notifications WHERE notification_type = 25)
)
SELECT id, user_id,
       CASE WHEN NOT ok THEN 'invalid' WHEN u2 IS NOT NULL AND c > 2 THEN 'multi'
            WHEN u2 IS NOT NULL AND c = 2 THEN 'double' ELSE 'single' END AS shape,
       CASE WHEN NOT ok THEN NULL
            WHEN u2 IS NOT NULL AND c > 2 THEN u || ' and ' || CAST(c - 1 AS VARCHAR) || CASE WHEN c - 1 = 1 THEN ' other' ELSE ' others' END
            WHEN u2 IS NOT NULL AND c = 2 THEN u || ', ' || u2 ELSE u END AS label,
       CASE WHEN NOT ok THEN NULL
            WHEN c > 1 AND u2 IS NULL THEN 'reacted to ' || CAST(c AS VARCHAR) || CASE WHEN c = 1 THEN ' of your post' ELSE ' of your posts' END
            ELSE title END AS description,
       CASE WHEN NOT ok THEN NULL ELSE COALESCE(icon, 'notification.reaction') END AS icon
FROM p
