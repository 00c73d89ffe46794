"""Physical plans: no cartesian products, no row-at-a-time Python, pushdown, and skew-safe partitioning."""

import pytest

from emojitally.plans import jobs

BATCH_JOBS = [
    "post_reaction_summary", "post_reactor_count", "topic_post_view", "top_reactors", "reactions_given",
    "reactions_received", "received_with_likes", "daily_reaction_report", "daily_reaction_report_long",
    "validate_toggles", "ingest_toggle_log", "replay_toggles", "apply_toggle_log", "materialize_state",
    "reaction_change_events", "late_click_report", "approx_top_reacted_posts", "audit_integrity",
    "counter_drift", "viewer_reaction", "viewer_used_main", "shadow_likes", "resolve_mentions",
    "export_feed_json", "notification_candidates", "collapse_by_post", "visible_posts", "engagement_totals",
    "backfill_missing_likes", "recount_daily_likes", "purge_user_reactions", "merge_reaction_alias",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product_or_row_udf(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.live_likes(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(post_action_type_id), EqualTo(post_action_type_id,2), IsNull(deleted_at)]" in plan
    assert "ReadSchema: struct<id:bigint,post_id:bigint,user_id:bigint,post_action_type_id:int,created_at:timestamp" in plan
    assert "updated_at" not in plan and "deleted_by_id" not in plan


def test_replay_is_partitioned_by_pair(spark, sf001):
    plan = plan_of(jobs.replay_toggles(spark, sf001))
    assert "hashpartitioning(user_id" in plan and "post_id" in plan.split("hashpartitioning(user_id")[1][:40]


def test_top_k_lists_limit_before_the_shuffle(spark, sf001):
    for name in ("top_reactors", "reactions_given", "reactions_received"):
        assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, sf001)), name
