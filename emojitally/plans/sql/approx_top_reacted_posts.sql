-- Exact top 100 posts by clicks, each event id counted once.
WITH d AS (SELECT event_id, post_id FROM (
       SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at NULLS LAST, user_id NULLS LAST, reaction_value NULLS LAST, client NULLS LAST, post_id NULLS LAST, ts NULLS LAST) AS n
       FROM reaction_toggles) WHERE n = 1),
     c AS (SELECT post_id, count(*) AS est_clicks FROM d GROUP BY post_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY est_clicks DESC, post_id) AS INTEGER) AS rank, post_id, est_clicks FROM c)
SELECT rank, post_id, est_clicks FROM r WHERE rank <= 100
