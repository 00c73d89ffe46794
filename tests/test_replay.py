"""The window-function replay against a plain loop, on made-up and real clicks."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import brute
from emojitally.config import ReactionSettings
from emojitally.operators import toggles
from emojitally.plans import jobs

T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)
SCHEMA = "event_id long, ts timestamp, user_id long, post_id long, reaction_value string, reject_reason string"


def make(spark, rows):
    data = [(e, T0 + timedelta(minutes=m), u, p, v, None if v in brute.VALID else "invalid_value")
            for e, m, u, p, v in rows]
    return spark.createDataFrame(data, SCHEMA)


def outcomes(df, settings=jobs.SITE, initial=None):
    out = toggles.replay_clicks(df, settings, initial_state=initial)
    return {r.event_id: (r.outcome, r.previous_value, r.new_value) for r in out.collect()}


def test_add_remove_by_two_members(spark):
    # hugs clicked by members 1, 2, 2, 1 on one post
    df = make(spark, [(1, 0, 1, 7, "hugs"), (2, 1, 2, 7, "hugs"), (3, 2, 2, 7, "hugs"), (4, 3, 1, 7, "hugs")])
    got = outcomes(df)
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["added", "added", "removed", "removed"]
    state = toggles.final_state(toggles.replay_clicks(df, jobs.SITE), jobs.SITE)
    assert state.count() == 0


def test_undo_window_denies(spark):
    # three quick clicks, then one 11 minutes after the last accepted one
    df = make(spark, [(1, 0, 1, 7, "hugs"), (2, 1, 1, 7, "hugs"), (3, 2, 1, 7, "hugs"), (4, 13, 1, 7, "hugs")])
    got = outcomes(df)
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["added", "removed", "added", "denied"]
    assert got[4][1:] == ("hugs", "hugs")


def test_switch_clear_and_plain_like(spark):
    df = make(spark, [(1, 0, 1, 7, "+1"), (2, 1, 1, 7, "laughing"), (3, 2, 1, 7, "heart"),
                      (4, 3, 1, 7, "heart"), (5, 4, 1, 7, "heart"), (6, 5, 1, 7, " Heart "), (7, 6, 1, 7, "clap")])
    got = outcomes(df)
    assert got[1] == ("added", None, "+1")
    assert got[2] == ("switched", "+1", "laughing")
    assert got[3] == ("cleared", "laughing", None)
    assert got[4] == ("added", None, "heart")
    assert got[5] == ("removed", "heart", None)
    assert got[6] == ("invalid", None, None)
    assert got[7] == ("added", None, "clap")


def test_main_over_reaction_without_like_switches(spark):
    # with clap excluded from liking, clicking the main reaction over clap keeps a plain like
    settings = ReactionSettings(excluded_from_like=("-1", "clap"))
    df = make(spark, [(1, 0, 1, 7, "clap"), (2, 1, 1, 7, "heart")])
    got = outcomes(df, settings)
    assert got[2] == ("switched", "clap", "heart")


def test_denied_click_does_not_restart_clock(spark):
    df = make(spark, [(1, 0, 1, 7, "+1"), (2, 10, 1, 7, "clap"), (3, 12, 1, 7, "+1"), (4, 15, 1, 7, "bogus")])
    got = outcomes(df)
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["added", "denied", "denied", "invalid"]
    assert got[4][1:] == ("+1", "+1")


def test_ties_on_time_are_ordered_by_event_id(spark):
    df = make(spark, [(9, 0, 1, 7, "+1"), (3, 0, 1, 7, "clap")])
    got = outcomes(df)
    assert got[3] == ("added", None, "clap") and got[9] == ("switched", "clap", "+1")


@pytest.fixture(scope="module")
def real_clicks(spark, sf001):
    clicks = jobs.replayable(jobs.ingested(jobs.store(spark, sf001))).cache()
    rows = [dict(r.asDict(), invalid=r.reject_reason is not None) for r in clicks.collect()]
    return clicks, rows


def test_replay_matches_loop_on_whole_log(spark, real_clicks):
    clicks, rows = real_clicks
    want, want_state = brute.replay(rows)
    got = outcomes(clicks)
    assert got == want
    state = toggles.final_state(toggles.replay_clicks(clicks, jobs.SITE), jobs.SITE)
    assert {(r.user_id, r.post_id): r.reaction_value for r in state.collect()} == \
        {k: v[0] for k, v in want_state.items()}


@pytest.mark.parametrize("split", ["2024-02-01", "2024-07-01", "2024-11-15"])
def test_any_split_merges_to_full_replay(spark, real_clicks, split):
    clicks, _ = real_clicks
    cut = F.lit(split).cast("timestamp")
    full = toggles.final_state(toggles.replay_clicks(clicks, jobs.SITE), jobs.SITE)
    first = toggles.final_state(toggles.replay_clicks(clicks.filter(F.col("ts") < cut), jobs.SITE), jobs.SITE)
    later = toggles.replay_clicks(clicks.filter(F.col("ts") >= cut), jobs.SITE, initial_state=first)
    merged = toggles.merge_state(first, later, jobs.SITE)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def test_outcome_counts_sum_to_clicks(spark, sf001):
    daily = jobs.toggle_outcome_daily(spark, sf001)
    total = daily.agg(F.sum("clicks")).first()[0]
    assert total == jobs.replay_toggles(spark, sf001).count()


def test_materialized_holders_sum_to_pairs(spark, sf001):
    state = jobs.apply_toggle_log(spark, sf001)
    mat = jobs.materialize_state(spark, sf001)
    per_post = {r.post_id: r.n for r in state.groupBy("post_id").agg(F.count("*").alias("n")).collect()}
    holders = {r.post_id: r.n for r in mat.groupBy("post_id").agg(F.sum("holders").alias("n")).collect()}
    assert per_post == holders
    assert mat.filter((F.col("reaction_value") == "heart") & F.col("reaction_users_count").isNotNull()).count() == 0


def test_state_tables_pass_integrity_audit(spark, sf001):
    from emojitally.operators.maintenance import audit_integrity
    state = toggles.final_state(jobs.replayed(jobs.store(spark, sf001)), jobs.SITE)
    t = toggles.state_tables(state, jobs.SITE)
    findings = audit_integrity(t["reactions"], t["reaction_users"], t["post_actions"], jobs.SITE)
    assert findings.count() == 0


def test_main_over_liked_reaction_can_switch(spark):
    settings = jobs.SITE.with_(main_over_reaction="switch")
    df = make(spark, [(1, 0, 1, 7, "+1"), (2, 1, 1, 7, "heart"), (3, 2, 1, 7, "heart")])
    got = outcomes(df, settings)
    assert got[2] == ("switched", "+1", "heart") and got[3] == ("removed", "heart", None)


def test_own_post_clicks_rejected_only_when_asked(spark, sf001):
    s = jobs.store(spark, sf001)
    own = ReactionSettings(deleted_emoji=("otter",), reject_own_posts=True)
    checked = toggles.ingest_toggle_log(s.reaction_toggles, s.posts, s.topics, s.categories, s.users,
                                        s.topic_users, own)
    authors = s.posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("author"))
    mine = checked.join(authors, "post_id").filter(F.col("author") == F.col("user_id"))
    reasons = {r.reject_reason for r in mine.collect()}
    assert "own_post" in reasons and None not in reasons
    default = jobs.ingest_toggle_log(spark, sf001).filter(F.col("reject_reason") == "own_post")
    assert default.count() == 0


def test_replay_matches_loop_on_odd_rows(spark, odd_dir):
    clicks = jobs.replayable(jobs.ingested(jobs.store(spark, odd_dir))).cache()
    rows = [dict(r.asDict(), invalid=r.reject_reason is not None) for r in clicks.collect()]
    want, want_state = brute.replay(rows)
    assert outcomes(clicks) == want
    state = toggles.final_state(toggles.replay_clicks(clicks, jobs.SITE), jobs.SITE)
    assert {(r.user_id, r.post_id): r.reaction_value for r in state.collect()} == \
        {k: v[0] for k, v in want_state.items()}


def test_summary_sums_to_reactor_count_on_replayed_tables(spark, sf001):
    from emojitally.operators import aggregates as A
    s = jobs.store(spark, sf001)
    t = toggles.state_tables(toggles.final_state(jobs.replayed(s), jobs.SITE), jobs.SITE)
    summary = A.post_reaction_summary(t["reactions"], t["reaction_users"], t["post_actions"], jobs.SITE)
    sums = {r.post_id: r.n for r in summary.groupBy("post_id").agg(F.sum("count").alias("n")).collect()}
    counts = {r.post_id: r.reaction_users_count for r in
              A.post_reactor_count(s.posts, t["post_actions"], t["reactions"], t["reaction_users"]).collect()
              if r.reaction_users_count > 0}
    assert sums == counts
