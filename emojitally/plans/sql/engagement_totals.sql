-- The ten headline like totals.
SELECT 'topic_user_liked' AS metric, CAST(count(*) FILTER (WHERE liked) AS BIGINT) AS value FROM topic_users
UNION ALL SELECT 'user_actions_liked', count(*) FILTER (WHERE action_type = 'LIKE') FROM user_actions
UNION ALL SELECT 'user_actions_was_liked', count(*) FILTER (WHERE action_type = 'WAS_LIKED') FROM user_actions
UNION ALL SELECT 'post_action_likes', count(*) FILTER (WHERE post_action_type_id = 2) FROM post_actions
UNION ALL SELECT 'post_like_count_total', COALESCE(sum(like_count), 0) FROM posts
UNION ALL SELECT 'topic_like_count_total', COALESCE(sum(like_count), 0) FROM topics
UNION ALL SELECT 'user_stat_likes_given_total', COALESCE(sum(likes_given), 0) FROM users
UNION ALL SELECT 'user_stat_likes_received_total', COALESCE(sum(likes_received), 0) FROM users
UNION ALL SELECT 'given_daily_like_total', COALESCE(sum(likes_given), 0) FROM given_daily_likes
UNION ALL SELECT 'reactions_total', count(*) FROM reaction_users
