"""Small hand-built cases of the documented behaviour of each operator."""

from pyspark.sql import functions as F

from emojitally.config import ReactionSettings
from emojitally.operators import aggregates as A
from emojitally.operators import facts as P
from emojitally.operators import feeds as W
from emojitally.operators import maintenance as M
from emojitally.operators import sync as Y
from forum import Forum, at

SITE = ReactionSettings(deleted_emoji=("otter",))


def like(i, post, user, t=0, deleted=None, kind=2):
    return {"id": i, "post_id": post, "user_id": user, "post_action_type_id": kind, "created_at": at(t),
            "updated_at": at(t), "deleted_at": deleted}


def summary_forum(spark, extra_reactions=(), extra_users=()):
    # u1, u2 'otter' and u3 '+1', each with a shadow like; u4 a plain like
    reactions = [{"id": 1, "post_id": 10, "reaction_type": 0, "reaction_value": "otter", "reaction_users_count": 2},
                 {"id": 2, "post_id": 10, "reaction_type": 0, "reaction_value": "+1", "reaction_users_count": 1},
                 *extra_reactions]
    users = [{"id": 100 + i, "reaction_id": r, "user_id": u, "post_id": 10, "created_at": at(i)}
             for i, (r, u) in enumerate([(1, 1), (1, 2), (2, 3), *extra_users])]
    likes = [like(1, 10, 1), like(2, 10, 2), like(3, 10, 3), like(4, 10, 4)]
    return Forum(spark, reactions=reactions, reaction_users=users, post_actions=likes,
                 posts=[{"id": 10, "topic_id": 1, "post_number": 1, "post_type": "regular"},
                        {"id": 11, "topic_id": 1, "post_number": 2, "post_type": "regular"}])


def test_summary_counts_each_member_once(spark):
    f = summary_forum(spark)
    settings = SITE.with_(deleted_emoji=())
    rows = A.post_reaction_summary(f.reactions, f.reaction_users, f.post_actions, settings).orderBy("rank").collect()
    assert [(r.reaction_value, r["count"]) for r in rows] == [("otter", 2), ("+1", 1), ("heart", 1)]
    counts = {r.post_id: r.reaction_users_count for r in
              A.post_reactor_count(f.posts, f.post_actions, f.reactions, f.reaction_users).collect()}
    assert counts == {10: 4, 11: 0}


def test_deleted_emoji_is_hidden(spark):
    f = summary_forum(spark)
    rows = A.post_reaction_summary(f.reactions, f.reaction_users, f.post_actions, SITE).collect()
    assert "otter" not in {r.reaction_value for r in rows}


def test_viewer_reaction_shows_emoji_then_main(spark):
    f = summary_forum(spark)
    got = {(r.user_id): r.reaction_value for r in
           P.viewer_reaction(f.reactions, f.reaction_users, f.post_actions, SITE.with_(deleted_emoji=())).collect()}
    assert got == {1: "otter", 2: "otter", 3: "+1", 4: "heart"}


def test_likers_and_activity_leave_out_reactors(spark):
    f = Forum(spark,
              reactions=[{"id": 1, "post_id": 10, "reaction_value": "clap", "reaction_users_count": 1}],
              reaction_users=[{"id": 1, "reaction_id": 1, "user_id": 1, "post_id": 10, "created_at": at()}],
              post_actions=[like(1, 10, 1), like(2, 10, 2), like(3, 11, 1)],
              user_actions=[{"id": 1, "action_type": "WAS_LIKED", "user_id": 9, "acting_user_id": 1,
                             "target_post_id": 10},
                            {"id": 2, "action_type": "WAS_LIKED", "user_id": 9, "acting_user_id": 1,
                             "target_post_id": 11},
                            {"id": 3, "action_type": "REPLY", "user_id": 9, "acting_user_id": None,
                             "target_post_id": 10}])
    assert {(r.post_id, r.user_id) for r in P.likers_without_reaction(f.post_actions, f.reaction_users).collect()} \
        == {(10, 2), (11, 1)}
    assert {r.id for r in P.activity_without_reactions(f.user_actions, f.reaction_users).collect()} == {2, 3}


def test_daily_report_fills_empty_days(spark):
    # 'cat' with a shadow like on the first and last of three days
    f = Forum(spark,
              reactions=[{"id": 1, "post_id": 10, "reaction_value": "cat", "reaction_users_count": 2}],
              reaction_users=[{"id": 1, "reaction_id": 1, "user_id": 1, "post_id": 10, "created_at": at(days=0)},
                              {"id": 2, "reaction_id": 1, "user_id": 2, "post_id": 10, "created_at": at(days=2)}],
              post_actions=[like(1, 10, 1, 0), like(2, 10, 2, 2 * 1440)])
    settings = SITE.with_(enabled_reactions=("+1", "cat"))
    start, end = at().date(), at(days=2).date()
    wide = A.daily_reaction_report(f.reactions, f.reaction_users, f.post_actions, start, end, settings)
    rows = wide.orderBy("day").collect()
    assert [(r.like_count, r.cat_count) for r in rows] == [(0, 1), (0, 0), (0, 1)]


def test_top_reactors_cut_off_and_main_merge(spark):
    reactions = [{"id": 1, "post_id": 10, "reaction_value": "laughing", "reaction_users_count": 3}]
    users = [{"id": i, "reaction_id": 1, "user_id": i, "post_id": 10, "created_at": at(i)} for i in (1, 2, 3)]
    f = Forum(spark, reactions=reactions, reaction_users=users, post_actions=[like(7, 10, 9, 5)],
              users=[{"id": 9, "username": "nine"}])
    rows = W.top_reactors(f.posts, f.post_actions, f.reactions, f.reaction_users, f.users, SITE, k=2).collect()
    laughing = sorted((r.rank, r.user_id, r["count"]) for r in rows if r.reaction_value == "laughing")
    assert laughing == [(1, 3, 3), (2, 2, 3)]
    heart = [(r.user_id, r.username, r["count"]) for r in rows if r.reaction_value == "heart"]
    assert heart == [(9, "nine", 1)]


def test_badge_backfill_and_once_only(spark):
    f = Forum(spark,
              posts=[{"id": 10, "topic_id": 1, "post_number": 1, "post_type": "regular"},
                     {"id": 11, "topic_id": 1, "post_number": 2, "post_type": "whisper"}],
              topics=[{"id": 1, "category_id": 5, "is_private": False}],
              categories=[{"id": 5, "read_restricted": False}],
              reaction_users=[{"id": 1, "reaction_id": 1, "user_id": 1, "post_id": 11, "created_at": at(0)},
                              {"id": 2, "reaction_id": 1, "user_id": 1, "post_id": 10, "created_at": at(5)}])
    eligible = W.badge_eligible_posts(f.posts, f.topics, f.categories)
    rows = W.first_reaction_badge(f.reaction_users, eligible).collect()
    assert [(r.user_id, r.post_id) for r in rows] == [(1, 10)]
    holders = spark.createDataFrame([(1,)], "user_id long")
    assert W.first_reaction_badge(f.reaction_users, eligible, holders).count() == 0


def sync_forum(spark):
    # '+1' on post 1 with a like, 'clap' on post 2 without one
    return Forum(
        spark,
        reactions=[{"id": 1, "post_id": 1, "reaction_value": "+1", "reaction_users_count": 1},
                   {"id": 2, "post_id": 2, "reaction_value": "clap", "reaction_users_count": 1}],
        reaction_users=[{"id": 1, "reaction_id": 1, "user_id": 5, "post_id": 1, "created_at": at(),
                         "updated_at": at()},
                        {"id": 2, "reaction_id": 2, "user_id": 5, "post_id": 2, "created_at": at(),
                         "updated_at": at()}],
        post_actions=[like(1, 1, 5)],
        user_actions=[{"id": 1, "action_type": "LIKE", "user_id": 5, "acting_user_id": 5, "target_post_id": 1,
                       "target_topic_id": 1, "created_at": at(), "updated_at": at()},
                      {"id": 2, "action_type": "WAS_LIKED", "user_id": 7, "acting_user_id": 5, "target_post_id": 1,
                       "target_topic_id": 1, "created_at": at(), "updated_at": at()}],
        posts=[{"id": 1, "topic_id": 1, "user_id": 7, "post_number": 1, "post_type": "regular", "like_count": 1},
               {"id": 2, "topic_id": 1, "user_id": 7, "post_number": 2, "post_type": "regular", "like_count": 0}],
        topics=[{"id": 1, "is_private": False, "like_count": 1}],
        users=[{"id": 5, "likes_given": 1, "likes_received": 0}, {"id": 7, "likes_given": 0, "likes_received": 1}],
        given_daily_likes=[{"user_id": 5, "given_date": at().date(), "likes_given": 1}],
        topic_users=[{"topic_id": 1, "user_id": 5, "liked": True}])


def test_sync_trashes_likes_when_their_emoji_becomes_excluded(spark):
    f = sync_forum(spark)
    settings = SITE.with_(excluded_from_like=("clap", "-1", "+1"))
    r = Y.sync_tables(f, settings)
    assert r.trashed.count() == 1 and r.inserted.count() == 0
    assert r.deleted_user_actions.count() == 2
    assert {x.user_id: (x.likes_given, x.likes_received) for x in r.user_stats.collect()} == {5: (0, 0), 7: (0, 0)}
    assert r.given_daily_likes.count() == 0
    assert [x.liked for x in r.topic_liked.collect()] == [False]


def test_sync_adds_likes_when_emoji_stops_being_excluded(spark):
    f = sync_forum(spark)
    r = Y.sync_tables(f, SITE)
    assert [(x.post_id, x.user_id) for x in r.inserted.collect()] == [(2, 5)]
    assert r.new_user_actions.count() == 2
    assert {x.user_id: x.likes_given for x in r.user_stats.collect()}[5] == 2
    assert [x.likes_given for x in r.given_daily_likes.collect()] == [2]
    again = Y.sync_likes(Y.synced_tables(f, r), SITE).filter(F.col("delta") != 0)
    assert again.count() == 0


def test_sync_skips_activity_for_posts_without_author(spark):
    f = sync_forum(spark)
    posts = f.posts.withColumn("user_id", F.when(F.col("id") == 2, None).otherwise(F.col("user_id")))
    f._frames["posts"] = posts
    r = Y.sync_tables(f, SITE)
    assert r.inserted.count() == 1 and r.new_user_actions.count() == 0


def test_maintenance_repairs(spark):
    f = Forum(spark,
              users=[{"id": 1, "deleted_at": at()}, {"id": 2}],
              reactions=[{"id": 1, "post_id": 10, "reaction_value": "heart", "reaction_users_count": 2},
                         {"id": 2, "post_id": 10, "reaction_value": "thumbsup", "reaction_users_count": 1},
                         {"id": 3, "post_id": 10, "reaction_value": "+1", "reaction_users_count": 1},
                         {"id": 4, "post_id": 11, "reaction_value": "thumbsup", "reaction_users_count": 1}],
              reaction_users=[{"id": 1, "reaction_id": 1, "user_id": 1, "post_id": 10},
                              {"id": 2, "reaction_id": 1, "user_id": 2, "post_id": 10},
                              {"id": 3, "reaction_id": 2, "user_id": 2, "post_id": 10},
                              {"id": 4, "reaction_id": 4, "user_id": 1, "post_id": 11}])
    purged = M.purge_user_reactions(f.users, f.reactions, f.reaction_users)
    assert {r.id: r.reaction_users_count for r in purged.report.collect()} == {1: 1, 2: 1, 3: 0, 4: 0}
    reset = M.reset_main_reaction_rows(f.reactions, f.reaction_users)
    assert {r.id: (r.reaction_users_count, r.removed_users) for r in reset.report.collect()}[1] == (None, 2)
    assert reset.reaction_users.filter(F.col("reaction_id") == 1).count() == 0
    merged = M.merge_reaction_alias(f.reactions, f.reaction_users)
    assert {r.id: r.reaction_value for r in merged.report.collect()} == {1: "heart", 3: "+1", 4: "+1"}
    assert merged.reaction_users.filter(F.col("reaction_id") == 2).count() == 0


def test_copy_on_move_keeps_originals(spark):
    f = Forum(spark,
              reactions=[{"id": 1, "post_id": 10, "reaction_value": "heart", "reaction_users_count": None}],
              reaction_users=[])
    moves = spark.createDataFrame([(10, 20)], "post_id long, target_post_id long")
    out = M.copy_reactions_on_move(f.reactions, f.reaction_users, moves)
    assert out.reactions.count() == 2 and out.reaction_users.count() == 0
    assert [tuple(r.user_ids) for r in out.report.collect()] == [()]


def test_mentions_resolve_ignoring_case(spark):
    f = Forum(spark,
              posts=[{"id": 1, "excerpt": "hi @Ann and @bob. see @nobody, mail a@b"},
                     {"id": 2, "excerpt": "no mentions here"}, {"id": 3, "excerpt": None},
                     {"id": 4, "excerpt": "@ÉLODIE!"}],
              users=[{"id": 1, "username": "ann", "name": "Ann Lee"}, {"id": 2, "username": "BOB.", "name": " Bob "},
                     {"id": 3, "username": "élodie", "name": "Élodie"}, {"id": 4, "username": "nobody", "name": ""}])
    got = {r.post_id: r.excerpt for r in P.resolve_mentions(f.posts, f.users).collect()}
    assert got == {1: "hi @Ann Lee and @ Bob  see @nobody, mail a@b", 2: "no mentions here", 4: "@Élodie!"}


def test_alias_merge_can_keep_votes(spark):
    f = Forum(spark,
              reactions=[{"id": 2, "post_id": 10, "reaction_value": "thumbsup", "reaction_users_count": 2},
                         {"id": 3, "post_id": 10, "reaction_value": "+1", "reaction_users_count": 1}],
              reaction_users=[{"id": 1, "reaction_id": 2, "user_id": 1, "post_id": 10},
                              {"id": 2, "reaction_id": 2, "user_id": 2, "post_id": 10},
                              {"id": 3, "reaction_id": 3, "user_id": 2, "post_id": 10}])
    merged = M.merge_reaction_alias(f.reactions, f.reaction_users, on_conflict="merge")
    assert {r.id: (r.reaction_value, r.reaction_users_count) for r in merged.report.collect()} == {3: ("+1", 2)}
    assert sorted((r.reaction_id, r.user_id) for r in merged.reaction_users.collect()) == [(3, 1), (3, 2)]


def test_wide_and_long_daily_reports_agree(spark, sf001):
    from emojitally.plans import jobs
    wide = jobs.daily_reaction_report(spark, sf001)
    long = {(r.day, r.reaction_value): r["count"] for r in jobs.daily_reaction_report_long(spark, sf001).collect()}
    days = wide.collect()
    assert len(days) == 731
    for row in days:
        assert row.like_count == long.get((row.day, "heart"), 0)
        for v in ("+1", "laughing", "open_mouth", "clap", "confetti_ball", "hugs"):
            assert row[f"{v}_count"] == long.get((row.day, v), 0)
