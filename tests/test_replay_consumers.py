"""Jobs built on the replay, checked with DuckDB over the replay's own output."""

import pytest

from emojitally.plans import jobs
from support import diff, duck_rows, duckdb_for, spark_rows

CHANGE_EVENTS_SQL = """
SELECT r.event_id, po.topic_id, r.post_id,
       list_distinct_ordered AS reactions,
       CASE WHEN COALESCE(t.is_private, false) THEN 'private'
            WHEN COALESCE(c.read_restricted, false) THEN 'restricted' ELSE 'public' END AS audience,
       CASE WHEN COALESCE(t.is_private, false) THEN
            COALESCE((SELECT list_sort(list(DISTINCT tu.user_id)) FROM topic_users tu
                      WHERE tu.topic_id = po.topic_id AND tu.allowed), []) END AS allowed_user_ids
FROM (SELECT *, CASE WHEN previous_value IS NULL OR previous_value = reaction_value THEN [reaction_value]
                     ELSE [reaction_value, previous_value] END AS list_distinct_ordered
      FROM replay WHERE outcome IN ('added', 'removed', 'switched', 'cleared')) r
LEFT JOIN posts po ON po.id = r.post_id
LEFT JOIN topics t ON t.id = po.topic_id
LEFT JOIN categories c ON c.id = t.category_id
"""

CANDIDATES_SQL = """
SELECT r.event_id, po.user_id AS recipient_id, r.user_id AS actor_id, r.post_id, r.ts,
       a.username AS display_username, a.name AS display_name,
       CASE WHEN r.new_value = 'heart' THEN 'heart' END AS reaction_icon
FROM replay r
JOIN posts po ON po.id = r.post_id
LEFT JOIN users rec ON rec.id = po.user_id
LEFT JOIN users a ON a.id = r.user_id
WHERE r.outcome IN ('added', 'switched') AND r.new_value IS NOT NULL AND po.user_id IS NOT NULL
  AND NOT COALESCE(rec.like_notification_frequency = 'never', false)
  AND NOT COALESCE(list_contains(rec.muted_user_ids, r.user_id), false)
  AND NOT EXISTS (SELECT 1 FROM topic_users tu WHERE tu.topic_id = po.topic_id AND tu.user_id = po.user_id
                  AND tu.notification_level = 'muted')
"""

HOLDERS_SQL = """
WITH ranked AS (
  SELECT user_id, post_id, new_value AS value,
         row_number() OVER (PARTITION BY user_id, post_id ORDER BY ts DESC, event_id DESC) AS n
  FROM replay WHERE outcome IN ('added', 'removed', 'switched', 'cleared')
), last AS (SELECT * FROM ranked WHERE n = 1)
SELECT post_id, value AS reaction_value, count(*) AS holders,
       CASE WHEN value = 'heart' THEN NULL ELSE count(*) END AS reaction_users_count,
       count(*) AS live_likes
FROM last WHERE value IS NOT NULL GROUP BY post_id, value
"""


OUTCOME_DAILY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, outcome, count(*) AS clicks FROM replay GROUP BY 1, 2
"""


@pytest.fixture(scope="module")
def duck_with_replay(spark, sf001):
    con = duckdb_for(sf001)
    replay = jobs.replay_toggles(spark, sf001).toPandas()
    con.register("replay_df", replay)
    con.execute("CREATE VIEW replay AS SELECT * FROM replay_df")
    return con


@pytest.mark.parametrize("name, sql", [("reaction_change_events", CHANGE_EVENTS_SQL),
                                       ("notification_candidates", CANDIDATES_SQL),
                                       ("materialize_state", HOLDERS_SQL),
                                       ("toggle_outcome_daily", OUTCOME_DAILY_SQL)])
def test_replay_consumers(spark, sf001, duck_with_replay, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    got = spark_rows(df, df.columns)
    want = duck_rows(duck_with_replay, sql, df.columns)
    assert got == want, diff(got, want)
