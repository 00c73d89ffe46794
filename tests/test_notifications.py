"""Notification operators against plain loops and hand-made cases."""

import json
import random
from datetime import datetime, timedelta, timezone
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

import brute
from emojitally.operators import notifications as N
from emojitally.plans import jobs

T0 = datetime(2024, 5, 1, 9, 0, tzinfo=timezone.utc)
CAND = ("event_id long, recipient_id long, actor_id long, post_id long, ts timestamp, display_username string, "
        "display_name string, reaction_icon string")
USERS = "id long, like_notification_frequency string"


def cands(spark, rows):
    return spark.createDataFrame(
        [(e, r, a, p, T0 + timedelta(hours=h), f"user{a}", f"Name {a}", i) for e, r, a, p, h, i in rows], CAND)


def test_first_time_and_daily_keeps_one_a_day(spark):
    users = spark.createDataFrame([(1, "first_time_and_daily")], USERS)
    df = cands(spark, [(1, 1, 5, 9, 0, None), (2, 1, 6, 9, 1, None), (3, 1, 7, 9, 25, "heart")])
    kept = {r.event_id for r in N.throttle_notifications(df, users).collect()}
    assert kept == {1, 3}


def test_always_collapses_within_a_day(spark):
    users = spark.createDataFrame([(1, "always")], USERS)
    df = cands(spark, [(1, 1, 2, 9, 0, None), (2, 1, 3, 9, 1, None)])
    rows = N.collapse_by_post(df, users).collect()
    assert len(rows) == 1 and rows[0].display_username == "user3" and rows[0].username2 == "user2"
    assert rows[0]["count"] == 2
    apart = cands(spark, [(1, 1, 2, 9, 0, None), (2, 1, 3, 9, 48, None)])
    assert N.collapse_by_post(apart, users).count() == 2


def test_gap_of_exactly_a_day_starts_a_new_notification(spark):
    users = spark.createDataFrame([(1, "always")], USERS)
    df = cands(spark, [(1, 1, 2, 9, 0, None), (2, 1, 3, 9, 24, None)])
    assert N.collapse_by_post(df, users).count() == 2


def test_consolidation_merges_bursts(spark):
    # threshold 1: the second single notification from one actor consolidates both
    users = spark.createDataFrame([(1, "always")], USERS)
    df = cands(spark, [(1, 1, 2, 9, 0, "heart"), (2, 1, 2, 10, 0.5, "heart")])
    out = N.consolidate_by_actor(N.collapse_by_post(df, users), threshold=1).collect()
    assert len(out) == 1 and out[0].consolidated and out[0]["count"] == 2 and out[0].reaction_icon == "heart"
    mixed = cands(spark, [(1, 1, 2, 9, 0, "heart"), (2, 1, 2, 10, 0.5, None)])
    out = N.consolidate_by_actor(N.collapse_by_post(mixed, users), threshold=1).collect()
    assert len(out) == 1 and out[0].reaction_icon is None


@pytest.fixture(scope="module")
def real_candidates(spark, sf001):
    s = jobs.store(spark, sf001)
    c = N.notification_candidates(jobs.replayed(s), s.posts, s.users, s.topic_users)
    freq = s.users.select(F.col("id").alias("recipient_id"), "like_notification_frequency")
    return c.join(freq, "recipient_id", "left").cache(), s.users


def test_throttle_matches_loop(spark, real_candidates):
    c, users = real_candidates
    rows = [r.asDict() for r in c.collect()]
    daily = [r for r in rows if r["like_notification_frequency"] == "first_time_and_daily"]
    others = {r["event_id"] for r in rows if r["like_notification_frequency"] != "first_time_and_daily"}
    got = {r.event_id for r in N.throttle_notifications(c.drop("like_notification_frequency"), users).collect()}
    assert got == others | brute.throttle_daily(daily)


@pytest.mark.parametrize("chunk", [timedelta(hours=1), timedelta(seconds=1), timedelta(days=3)])
def test_collapse_matches_loop(spark, real_candidates, chunk):
    c, users = real_candidates
    throttled = N.throttle_notifications(c.drop("like_notification_frequency"), users).join(
        c.select("event_id", "like_notification_frequency"), "event_id")
    rows = [r.asDict() for r in throttled.collect()]
    always = [r for r in rows if r["like_notification_frequency"] == "always"]
    want = brute.collapse(always)
    got = {r.event_id: (r["count"], r.username2)
           for r in N.collapse_by_post(throttled.drop("like_notification_frequency"), users, chunk).collect()
           if r.event_id in {a["event_id"] for a in always}}
    assert got == want


def test_candidates_respect_opt_outs(spark, sf001, real_candidates):
    c, users = real_candidates
    assert c.filter(F.col("like_notification_frequency") == "never").count() == 0
    muted = c.join(users.select(F.col("id").alias("recipient_id"), "muted_user_ids"), "recipient_id").filter(
        F.array_contains("muted_user_ids", F.col("actor_id")))
    assert muted.count() == 0


def test_digest_labels(spark):
    data = [
        (1, 9, 25, '{"display_username": "ann", "count": 1, "topic_title": "Hello"}'),
        (2, 9, 25, '{"display_username": "ann", "username2": "bob", "count": 2, "topic_title": "Hello"}'),
        (3, 9, 25, '{"display_username": "ann", "username2": "bob", "count": 3, "reaction_icon": "heart"}'),
        (4, 9, 25, '{"username": "ann", "count": 2, "consolidated": true}'),
        (5, 9, 25, '{"display_username": "ann", "count'),  # made up for the test: a truncated payload
        (6, 9, 5, '{"display_username": "ann"}'),
    ]
    df = spark.createDataFrame(data, "id long, user_id long, notification_type int, data string")
    got = {r.id: (r.shape, r.label, r.description, r.icon) for r in N.notification_digest(df).collect()}
    assert got[1] == ("single", "ann", "Hello", "notification.reaction")
    assert got[2] == ("double", "ann, bob", "Hello", "notification.reaction")
    assert got[3] == ("multi", "ann and 2 others", None, "heart")
    assert got[4] == ("single", "ann", "reacted to 2 of your posts", "notification.reaction")
    assert got[5] == ("invalid", None, None, None)
    assert 6 not in got


@pytest.mark.parametrize("chunk", [timedelta(hours=1), timedelta(minutes=7), timedelta(days=2)])
def test_parallel_throttle_matches_loop(spark, real_candidates, chunk):
    c, users = real_candidates
    rows = [r.asDict() for r in c.collect()]
    daily = [r for r in rows if r["like_notification_frequency"] == "first_time_and_daily"]
    others = {r["event_id"] for r in rows if r["like_notification_frequency"] != "first_time_and_daily"}
    out = N.throttle_notifications(c.drop("like_notification_frequency"), users, chunk=chunk)
    assert {r.event_id for r in out.collect()} == others | brute.throttle_daily(daily)


def test_parallel_throttle_on_made_up_edges(spark):
    users = spark.createDataFrame([(1, "first_time_and_daily")], USERS)
    # exact one-day gaps, ties on time, empty days in between
    df = cands(spark, [(1, 1, 5, 9, 0, None), (2, 1, 6, 9, 24, None), (3, 1, 7, 9, 24, None),
                       (4, 1, 7, 9, 47.9, None), (5, 1, 7, 9, 48, None), (6, 1, 7, 9, 200, None),
                       (7, 1, 7, 9, 223.99, None), (8, 1, 7, 9, 224, None)])
    loop = brute.throttle_daily([r.asDict() for r in df.collect()])
    out = {r.event_id for r in N.throttle_notifications(df, users).collect()}
    assert out == loop == {1, 2, 5, 6, 8}


def test_throttle_follows_a_busy_post_for_weeks(spark):
    rng = random.Random(5)
    users = spark.createDataFrame([(1, "first_time_and_daily")], USERS)
    busy = accumulate(rng.choice([0, 0.25, 1, 5, 23.75]) for _ in range(300))
    quiet = accumulate(rng.choice([23.75, 24, 24.25, 90]) for _ in range(60))
    df = cands(spark, [(i, 1, 5, post, hours, None) for i, (post, hours) in enumerate(
        [(9, at) for at in busy] + [(10, at) for at in quiet])]).repartition(4)
    kept = {r.event_id for r in N.throttle_notifications(df, users).collect()}
    assert kept == brute.throttle_daily([r.asDict() for r in df.collect()])
    assert len(kept) > 60


def test_folds_match_loops_on_odd_rows(spark, odd_dir):
    s = jobs.store(spark, odd_dir)
    c = N.notification_candidates(jobs.replayed(s), s.posts, s.users, s.topic_users)
    freq = s.users.select(F.col("id").alias("recipient_id"), "like_notification_frequency")
    c = c.join(freq, "recipient_id", "left").cache()
    rows = [r.asDict() for r in c.collect()]
    daily = [r for r in rows if r["like_notification_frequency"] == "first_time_and_daily"]
    others = {r["event_id"] for r in rows if r["like_notification_frequency"] != "first_time_and_daily"}
    got = {r.event_id for r in N.throttle_notifications(c.drop("like_notification_frequency"), s.users).collect()}
    assert got == others | brute.throttle_daily(daily)
    kept = N.throttle_notifications(c.drop("like_notification_frequency"), s.users)
    always_ids = {r["event_id"] for r in rows if r["like_notification_frequency"] == "always"}
    kept_ids = {k.event_id for k in kept.collect()}
    kept_rows = [r for r in rows if r["event_id"] in kept_ids]
    want = brute.collapse([r for r in kept_rows if r["event_id"] in always_ids])
    got = {r.event_id: (r["count"], r.username2) for r in N.collapse_by_post(kept, s.users).collect()
           if r.event_id in always_ids}
    assert got == want


def plain_consolidation(rows, threshold, window):
    """One actor's single notifications as ``(second, icon)`` in order, followed in a plain loop."""
    out, singles, merged = [], [], None
    for number, (at, icon) in enumerate(rows):
        if merged and merged[0] > at - window:
            merged[1] += 1
            merged[2] = merged[2] if merged[2] == icon else None
            continue
        merged = None
        out += [(then, 1, own) for then, own in singles if then <= at - window]
        singles = [single for single in singles if single[0] > at - window] + [(at, icon)]
        if len(singles) > threshold:
            icons = {own for _, own in singles}
            merged, singles = [at, len(singles), icons.pop() if len(icons) == 1 else None], []
            out.append(merged)
    return sorted((at, count, icon or "") for at, count, icon in [*out, *((at, 1, own) for at, own in singles)])


@pytest.mark.parametrize("spread", [0.3, 1.0, 3.0])
def test_consolidation_matches_loop_and_splits_a_busy_pair(spark, spread):
    rng = random.Random(int(spread * 10))
    times = list(accumulate(rng.choice([0, 7200, rng.randrange(int(spread * 3600))]) for _ in range(1500)))
    rows = [(at, rng.choice(["heart", "heart", None])) for at in times]
    frame = cands(spark, [(i, 1, 2, i, at / 3600, icon) for i, (at, icon) in enumerate(rows)]).withColumn(
        "username2", F.lit(None).cast("string"))
    out = N.consolidate_by_actor(frame.withColumn("count", F.lit(1)), threshold=3)
    got = sorted((round((r.ts - T0.replace(tzinfo=None)).total_seconds()), r["count"], r.reaction_icon or "")
                 for r in out.withColumn("ts", F.col("ts").cast("timestamp_ntz")).collect())
    assert got == plain_consolidation(rows, 3, 7200)
    timed = frame.withColumn("ts_us", F.unix_micros("ts"))
    pieces = N.with_stretches(timed, ["recipient_id", "display_username"], 7_200_000_000).groupBy("stretch").count()
    gaps = sum(b - a >= 7200 for a, b in zip(times, times[1:], strict=False))
    assert pieces.count() == gaps + 1 > 100


def test_notifications_already_sent_count(spark):
    def sent(number, user, minutes, **data):
        return number, user, 25, json.dumps(data), T0 + timedelta(minutes=minutes)

    stored = spark.createDataFrame([
        sent(1, 1, -10, display_username="user2", reaction_icon="heart"),
        sent(2, 1, -300, display_username="user2"),                       # too old
        sent(3, 1, -5, display_username="user2", username2="user3"),      # names two
        sent(4, 5, -5, display_username="user2", count=4, consolidated=True),
        (5, 1, 25, '{"display_username": "user2", "co', T0)],             # made up for the test: a truncated payload
        "id long, user_id long, notification_type int, data string, created_at timestamp")
    new = cands(spark, [(1, 1, 2, 9, 0, "heart"), (2, 5, 2, 10, 0, None)]).withColumn("username2", F.lit(None).cast("string"))
    got = {r.recipient_id: (r["count"], r.consolidated, r.reaction_icon, r.replaced_ids)
           for r in N.consolidate_by_actor(new.withColumn("count", F.lit(1)), 1, notifications=stored).collect()}
    assert got == {1: (2, True, "heart", [1]), 5: (5, True, None, [4])}
