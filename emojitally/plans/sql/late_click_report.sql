-- Per UTC day of arrival: clicks, late ones (over an hour), early ones, and the largest lag in whole seconds.
WITH firsts AS (
  SELECT event_id, ts, received_at, user_id, post_id, reaction_value, client FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id
                                    ORDER BY received_at NULLS LAST, user_id NULLS LAST, reaction_value NULLS LAST, client NULLS LAST, post_id NULLS LAST, ts NULLS LAST) AS n FROM reaction_toggles) WHERE n = 1
)
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS clicks,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       count(*) FILTER (WHERE received_at < ts) AS early,
       CAST(floor(max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM firsts GROUP BY 1
