"""Rows written by hand: pages from cursors, one actor's page, rows without keys, and the repaired store."""

import datetime as dt

from pyspark.sql import functions as F

from emojitally.operators import aggregates, facts, feeds, maintenance, toggles
from emojitally.plans import jobs, writers
from emojitally.sources.tables import SCHEMAS, ForumStore


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def table(spark, name, *rows):
    """Rows given by some of their columns; the others are null."""
    return spark.createDataFrame([tuple(row.get(field) for field in SCHEMAS[name].names) for row in rows], SCHEMAS[name])


def test_paging_reaches_every_row_when_ids_follow_time(spark):
    rows = spark.createDataFrame([(1, source, i, 7 + i % 2, 5, "clap", at(i)) for source in ("like", "reaction")
                                  for i in range(1, 48)],
                                 "author_id long, source string, id long, actor_id long, post_id long, "
                                 "reaction_value string, created_at timestamp")
    seen, cursors = [], None
    while True:
        page = feeds.received_page(rows, cursors).collect()
        if not page:
            break
        seen += [(r.source, r.id) for r in sorted(page, key=lambda r: r.rank)]
        last = {r.source: r.id for r in sorted(page, key=lambda r: r.rank)}
        cursors = spark.createDataFrame([(1, last.get("like"), last.get("reaction"))],
                                        "author_id long, before_like_id long, before_reaction_user_id long")
    assert seen == [(source, i) for i in range(47, 0, -1) for source in ("like", "reaction")]
    mine = feeds.received_page(rows, by_actor=True).filter("actor_id = 8").orderBy("rank").collect()
    assert [r.id for r in mine] == [i for i in range(47, 27, -2) for _ in "ab"]


def test_rows_without_post_member_or_emoji_are_left_out(spark):
    reactions = table(spark, "reactions", *[
        {"id": i, "post_id": post, "reaction_type": 0, "reaction_value": value, "reaction_users_count": 1}
        for i, post, value in ((1, 10, "clap"), (2, None, "clap"), (3, 10, None))])
    members = table(spark, "reaction_users", *[
        {"id": i, "reaction_id": i, "user_id": 5, "post_id": 10, "created_at": at(i)} for i in (1, 2, 3)],
        {"id": 4, "reaction_id": 1, "user_id": None, "post_id": 10, "created_at": at(4)})
    likes = table(spark, "post_actions", *[
        {"id": i, "post_id": post, "user_id": user, "post_action_type_id": 2, "created_at": at(i)}
        for i, (post, user) in enumerate([(None, 6), (10, None), (11, 6)])])
    summary = aggregates.post_reaction_summary(reactions, members, likes)
    assert {(r.post_id, r.reaction_value, r["count"]) for r in summary.collect()} == {
        (10, "clap", 1), (10, "heart", 1), (11, "heart", 1)}
    choice = facts.viewer_reaction(reactions, members, likes)
    assert {(r.post_id, r.user_id, r.reaction_value) for r in choice.collect()} == {(10, 5, "clap"), (11, 6, "heart")}
    users, posts = table(spark, "users", {"id": 5, "username": "ann"}), table(spark, "posts", {"id": 10})
    top = feeds.top_reactors(posts, likes, reactions, members, users).collect()
    assert {(r.post_id, r.reaction_value) for r in top} == {(10, "clap"), (10, "heart"), (11, "heart")}
    assert all(r["count"] is not None for r in top)


def test_an_event_counts_for_the_post_of_its_first_delivery(spark):
    clicks = table(spark, "reaction_toggles", *[
        {"event_id": event, "post_id": post, "received_at": at(minute), "ts": at(0)}
        for event, post, minute in ((1, 10, 0), (1, 11, 1), (2, 10, 5), (3, 12, 2), (3, 12, 2))])
    assert [tuple(r) for r in toggles.approx_top_reacted_posts(clicks).collect()] == [(1, 10, 2), (2, 12, 1)]


def test_repaired_store_passes_the_audit_and_stays_as_it_is(spark, odd_dir, scratch):
    writers.repair_reaction_store(spark, odd_dir, scratch)
    before, after = ForumStore(spark, odd_dir), ForumStore(spark, scratch)
    findings = maintenance.audit_integrity(after.reactions, after.reaction_users, before.post_actions)
    assert findings.filter(F.col("check") != "missing_like").count() == 0
    dropped = spark.read.parquet(f"{scratch}/quarantine")
    assert dropped.count() + after.reaction_users.count() == before.reaction_users.count()
    assert dropped.filter("reason is null").count() == 0
    again = maintenance.repair_reaction_store(before.users, after.reactions, after.reaction_users)
    for new, old in ((again.reactions, after.reactions), (again.reaction_users, after.reaction_users)):
        assert new.select(*old.columns).exceptAll(old).isEmpty() and old.exceptAll(new.select(*old.columns)).isEmpty()


def test_personal_view_shares_the_post_part_and_hides_what_a_member_may_not_see(spark, sf001):
    view = jobs.personal_topic_view(spark, sf001)
    rows = view.collect()
    shared = {}
    for r in rows:
        assert shared.setdefault(r.post_id, (r.reactions, r.reaction_users_count, r.only_main)) == (
            r.reactions, r.reaction_users_count, r.only_main)
    shown = {(r.user_id, r.post_id) for r in rows}
    assert len(shown) == len(rows)
    related = {(r.user_id, r.topic_id) for r in ForumStore(spark, sf001).topic_users.collect()}
    topic = {r.id: r.topic_id for r in ForumStore(spark, sf001).posts.select("id", "topic_id").collect()}
    for r in jobs.visible_posts(spark, sf001).collect():
        if (r.viewer_id, topic.get(r.post_id)) in related:
            assert ((r.viewer_id, r.post_id) in shown) == r.visible
    own = {(r.user_id, r.post_id): r.reaction_value for r in jobs.viewer_reaction(spark, sf001).collect()}
    assert all(r.own_reaction == own.get((r.user_id, r.post_id)) for r in rows)
