"""Jobs that write tables: complete outputs, reruns that change nothing, slices applied once."""

import json
import os

from pyspark.sql import functions as F

from emojitally.operators import toggles
from emojitally.plans import jobs, writers


def test_ingest_writes_accepted_and_quarantine(spark, sf001, scratch):
    raw = f"{sf001}/reaction_toggles.parquet"
    out = os.path.join(scratch, "ingest")
    writers.ingest_click_files(spark, raw, sf001, out)
    accepted = spark.read.parquet(os.path.join(out, "accepted"))
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    distinct_events = spark.read.parquet(raw).select("event_id").distinct().count()
    assert accepted.count() + quarantine.count() == distinct_events
    assert quarantine.filter(F.col("reject_reason").isNull()).count() == 0
    first = sorted(r.event_id for r in accepted.select("event_id").collect())
    writers.ingest_click_files(spark, raw, sf001, out)
    assert sorted(r.event_id for r in spark.read.parquet(os.path.join(out, "accepted")).select("event_id").collect()) \
        == first


def test_apply_toggle_log_writes_consistent_tables(spark, sf001, scratch):
    out = os.path.join(scratch, "state")
    writers.apply_toggle_log(spark, sf001, out)
    state = spark.read.parquet(os.path.join(out, "state"))
    reactions = spark.read.parquet(os.path.join(out, "reactions"))
    users = spark.read.parquet(os.path.join(out, "reaction_users"))
    likes = spark.read.parquet(os.path.join(out, "post_actions"))
    assert state.count() == jobs.apply_toggle_log(spark, sf001).count()
    assert users.count() == state.filter(~F.col("is_plain_like")).count()
    assert likes.count() == state.filter(F.col("has_like")).count()
    stored = reactions.filter(F.col("reaction_users_count").isNotNull()).agg(F.sum("reaction_users_count")).first()[0]
    assert stored == users.count()
    before = sorted(map(tuple, reactions.collect()))
    writers.apply_toggle_log(spark, sf001, out)
    again = spark.read.parquet(os.path.join(out, "reactions"))
    assert sorted(map(tuple, again.collect())) == before


def test_state_store_applies_each_slice_once(spark, sf001, scratch):
    clicks = jobs.replayable(jobs.ingested(jobs.store(spark, sf001))).cache()
    cut = F.lit("2024-07-01").cast("timestamp")
    store = writers.StateStore(spark, f"file://{scratch}/store")
    assert store.apply("2024H1", clicks.filter(F.col("ts") < cut))
    assert store.apply("2024H2", clicks.filter(F.col("ts") >= cut))
    assert not store.apply("2024H2", clicks.filter(F.col("ts") >= cut))
    cols = list(toggles.STATE_COLUMNS)
    merged = sorted(tuple(r[c] for c in cols) for r in store.current().collect())
    full = sorted(tuple(r[c] for c in cols) for r in jobs.apply_toggle_log(spark, sf001).collect())
    assert merged == full
    assert store.entries() == {"2024H1": 0, "2024H2": 1}


def test_state_store_passes_over_redelivered_clicks(spark, sf001, scratch):
    clicks = jobs.replayable(jobs.ingested(jobs.store(spark, sf001))).cache()
    months = [F.lit(f"2024-{month:02}-01").cast("timestamp") for month in (5, 7)]
    store = writers.StateStore(spark, f"file://{scratch}/store")
    store.apply("until June", clicks.filter(F.col("ts") < months[1]))
    store.apply("from May", clicks.filter(F.col("ts") >= months[0]))  # two months again
    store.apply("all again", clicks)
    cols = list(toggles.STATE_COLUMNS)
    merged = sorted(tuple(r[c] for c in cols) for r in store.current().collect())
    assert merged == sorted(tuple(r[c] for c in cols) for r in jobs.apply_toggle_log(spark, sf001).collect())


def test_topic_view_follows_the_slices(spark, sf001, scratch):
    s = jobs.store(spark, sf001)
    clicks = jobs.replayable(jobs.ingested(s)).cache()
    store = writers.StateStore(spark, f"file://{scratch}/store", s.posts)
    for month in (3, 8, 13):
        end = F.lit(f"{2024 + month // 13}-{month % 12:02}-01").cast("timestamp")
        store.apply(f"until {month}", clicks.filter(F.col("ts") < end))  # each holds all earlier clicks again
    view, whole = store.topic_view(), toggles.topic_view_of_state(jobs.apply_toggle_log(spark, sf001), s.posts, jobs.SITE)
    assert view.exceptAll(whole).count() == whole.exceptAll(view).count() == 0
    assert view.count() == s.posts.count() and view.filter("reaction_users_count > 0").count() > 0


def test_badges_are_granted_once(spark, sf001, scratch):
    grants = f"file://{scratch}/grants"
    first = writers.grant_first_reaction_badges(spark, sf001, grants).count()
    second = writers.grant_first_reaction_badges(spark, sf001, grants).count()
    stored = spark.read.parquet(grants)
    assert first > 0 and second == 0
    assert stored.count() == stored.select("user_id").distinct().count() == first


def test_topic_view_and_json_export(spark, sf001, scratch):
    view_dir = os.path.join(scratch, "view")
    writers.topic_post_view(spark, sf001, view_dir)
    view = spark.read.parquet(view_dir)
    assert view.count() == jobs.store(spark, sf001).posts.count()
    files = view.select("topic_id", F.input_file_name().alias("file")).distinct()
    assert files.count() == view.select("topic_id").distinct().count()
    feed_dir = os.path.join(scratch, "feed")
    writers.export_feed_json(spark, sf001, feed_dir)
    lines = spark.read.text(feed_dir).collect()
    assert len(lines) == jobs.export_feed_json(spark, sf001).count()
    record = json.loads(lines[0].value)
    assert set(record) == {"id", "user_id", "post_id", "created_at", "user", "post", "reaction"}
    assert record["reaction"]["reaction_type"] == "emoji"


def test_sync_writes_tables_that_need_no_second_sync(spark, sf001, scratch):
    out = os.path.join(scratch, "synced")
    writers.sync_likes(spark, sf001, out)
    report = {r.metric: r.delta for r in spark.read.parquet(os.path.join(out, "report")).collect()}
    assert report["post_action_likes"] > 0
    src = jobs.store(spark, sf001)
    synced = src.override(**{t: spark.read.parquet(os.path.join(out, t)) for t in
                             ("post_actions", "user_actions", "posts", "topics", "users", "given_daily_likes",
                              "topic_users")})
    from emojitally.operators import sync
    again = sync.sync_likes(synced, jobs.SITE)
    assert again.filter(F.col("delta") != 0).count() == 0


def test_load_tables_widens_narrow_ids(spark, scratch):
    from emojitally.sources.tables import load_tables
    narrow = spark.createDataFrame([(1, 2, 3, 4)], "id int, reaction_id int, user_id int, post_id int")
    narrow.write.parquet(os.path.join(scratch, "reaction_users.parquet"))
    df = load_tables(spark, scratch, ["reaction_users"])["reaction_users"]
    assert dict(df.dtypes)["id"] == "bigint"
    assert df.select("id", "user_id").first() == (1, 3)
