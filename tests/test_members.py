"""Standing of members against a direct solution, and merged accounts on small tables."""

import numpy as np
import pytest

from emojitally.operators import members
from emojitally.operators.aggregates import engagement_totals
from emojitally.plans import jobs
from forum import Forum, at


def solved(likes: dict[tuple, int]) -> dict:
    """The scores from the equations themselves, given how many posts of an author each member likes."""
    people = sorted({p for pair in likes for p in pair})
    n, at_ = len(people), {p: i for i, p in enumerate(people)}
    weights = np.zeros((n, n))
    for (liker, author), posts in likes.items():
        weights[at_[author], at_[liker]] = posts
    sums = weights.sum(axis=0)
    shares = np.where(sums > 0, weights / np.where(sums > 0, sums, 1), 1 / n)
    return dict(zip(people, np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))))


def test_reputation_solves_its_equations(spark, sf001):
    s = jobs.store(spark, sf001)
    likes = s.post_actions.filter("post_action_type_id = 2 and deleted_at is null").toPandas()
    author = s.posts.select("id", "user_id").toPandas().dropna().set_index("id")["user_id"]
    pairs = {(int(r.post_id), int(r.user_id)) for r in likes.itertuples() if r.post_id in author.index}
    counted = {}
    for post, liker in pairs:
        if author[post] != liker:
            counted[liker, int(author[post])] = counted.get((liker, int(author[post])), 0) + 1
    got = {r.user_id: r.score for r in jobs.member_reputation(spark, sf001).collect()}
    want = solved(counted)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-11 and abs(sum(got.values()) - 1) < 1e-9


def test_reputation_of_few_members(spark):
    like = {"post_action_type_id": 2}
    tables = Forum(spark, posts=[{"id": 1, "user_id": 10}, {"id": 2, "user_id": 10}, {"id": 3, "user_id": 11},
                                 {"id": 4}],
                   post_actions=[{"id": i, "post_id": p, "user_id": u, **like, **more} for i, (p, u, more) in enumerate([
                       (1, 11, {}), (1, 11, {}), (2, 11, {}), (3, 12, {}), (1, 12, {}),
                       (1, 10, {}), (4, 13, {}), (9, 13, {}), (3, 14, {"deleted_at": at()})])])
    got = {r.user_id: r.score for r in members.member_reputation(tables.post_actions, tables.posts).collect()}
    assert got == pytest.approx(solved({(11, 10): 2, (12, 11): 1, (12, 10): 1}))
    assert members.member_reputation(tables.post_actions.limit(0), tables.posts).count() == 0


def test_scores_are_not_sent_through_the_driver(spark):
    tables = Forum(spark, posts=[{"id": 1, "user_id": 10}], post_actions=[{"id": 1, "post_id": 1, "user_id": 11, "post_action_type_id": 2}])
    stored = [members.stage(table) for table in (tables.post_actions, tables.posts)]
    scores = members.member_reputation(*stored)
    plans = [frame._jdf.queryExecution().executedPlan().toString() for frame in (members.liked_authors(*stored), scores)]
    assert "SortMergeJoin" in plans[0] and not any("Broadcast" in plan for plan in plans)


def merges(spark, *pairs):
    return spark.createDataFrame(list(pairs), "source_id long, target_id long")


def test_merges_follow_chains_in_any_order(spark):
    links = [(i, i + 1) for i in range(1, 7)] + [(8, 8)]
    found = members.final_targets(merges(spark, *reversed(links))).collect()
    assert {tuple(r) for r in found} == {(i, 7) for i in range(1, 7)}


def test_merged_member_keeps_one_choice_and_like_per_post(spark):
    like = {"post_action_type_id": 2, "created_at": at()}
    tables = Forum(
        spark,
        users=[{"id": i, "likes_given": 9, "likes_received": 9} for i in (1, 2, 3)],
        posts=[{"id": 50, "topic_id": 5, "user_id": 3, "like_count": 2}, {"id": 51, "topic_id": 5, "user_id": 1, "like_count": 7}],
        topics=[{"id": 5, "like_count": 9}],
        reactions=[{"id": 70, "post_id": 50, "reaction_users_count": 2}, {"id": 71, "post_id": 50, "reaction_users_count": 1}],
        reaction_users=[
            {"id": 1, "reaction_id": 70, "user_id": 1, "post_id": 50, "created_at": at(5)},
            {"id": 2, "reaction_id": 71, "user_id": 2, "post_id": 50, "created_at": at(1)},
            {"id": 3, "reaction_id": 70, "user_id": 2, "post_id": 60, "created_at": at(1)},
            {"id": 4, "reaction_id": 70, "user_id": 2, "post_id": 60, "created_at": at(2)},  # a repeat of the target's own
            {"id": 5, "user_id": 1, "created_at": at()}, {"id": 6, "user_id": 2, "created_at": at()},
            {"id": 7, "reaction_id": 70, "post_id": 50, "created_at": at()}],
        post_actions=[{"id": 1, "post_id": 50, "user_id": 1, "deleted_at": at(9), **like},
                      {"id": 2, "post_id": 50, "user_id": 2, **like}, {"id": 3, "post_id": 51, "user_id": 3, **like},
                      {"id": 4, "post_id": 50, "user_id": 1, "post_action_type_id": 3, "created_at": at()}],
        user_actions=[{"id": i, "action_type": kind, "user_id": owner, "acting_user_id": actor, "target_post_id": post,
                       "created_at": at()} for i, (kind, owner, actor, post) in enumerate([
                           ("LIKE", 1, 1, 50), ("LIKE", 2, 2, 50), ("WAS_LIKED", 3, 1, 50), ("WAS_LIKED", 3, 2, 50),
                           ("LIKE", 3, 3, 51), ("WAS_LIKED", 1, 3, 51), ("REPLY", 1, 1, 50)])],
        given_daily_likes=[{"user_id": u, "given_date": at().date(), "likes_given": 4} for u in (1, 2)],
        topic_users=[{"topic_id": 5, "user_id": 1, "liked": True, "notification_level": "muted", "last_visited_at": at(1)},
                     {"topic_id": 5, "user_id": 2, "liked": False, "notification_level": "watching", "last_visited_at": at(2)}],
        notifications=[{"id": 1, "user_id": 1}, {"id": 2, "user_id": 3}],
        user_badges=[{"id": 1, "badge_id": 4, "user_id": 1}, {"id": 2, "badge_id": 4, "user_id": 2}])
    merged = members.merge_members(tables, merges(spark, (1, 2)))

    def rows(name, *columns):
        return sorted((tuple(r) for r in merged.tables[name].select(*columns).collect()), key=repr)

    assert rows("reaction_users", "id", "user_id") == [(1, 2), (3, 2), (4, 2), (5, 2), (6, 2), (7, None)]
    assert [r.id for r in merged.dropped.collect()] == [2]
    assert rows("reactions", "id", "reaction_users_count") == [(70, 4), (71, 0)]
    assert rows("post_actions", "id", "user_id") == [(2, 2), (3, 3), (4, 2)]  # the like in force stays
    assert rows("user_actions", "action_type", "user_id", "acting_user_id") == [
        ("LIKE", 2, 2), ("LIKE", 3, 3), ("REPLY", 2, 2), ("WAS_LIKED", 2, 3), ("WAS_LIKED", 3, 2)]
    assert rows("users", "id", "likes_given", "likes_received") == [(2, 1, 1), (3, 1, 1)]
    assert rows("posts", "id", "user_id", "like_count") == [(50, 3, 1), (51, 2, 1)]
    assert rows("topics", "id", "like_count") == [(5, 2)]
    assert rows("given_daily_likes", "user_id", "likes_given") == [(2, 1), (3, 1)]
    assert rows("topic_users", "user_id", "liked", "notification_level") == [(2, True, "watching")]
    assert rows("notifications", "id", "user_id") == [(1, 2), (2, 3)]
    assert rows("user_badges", "id", "user_id") == [(1, 2), (2, 2)]


def test_mutes_of_merged_members_pass_to_their_targets(spark):
    lists = {1: [9], 2: [1, 7], 3: [7, 1, 2, 8], 4: [8, 8], 5: None, 6: [], 7: [None, 1]}
    users = [{"id": i, "muted_user_ids": muted} for i, muted in lists.items()]
    merged = members.merge_members(Forum(spark, users=[*users, users[2]]), merges(spark, (1, 2)))
    found = sorted((r.id, r.muted_user_ids) for r in merged.tables["users"].collect())
    assert found == [(2, [7]), (3, [7, 2, 8]), (3, [7, 2, 8]), (4, [8, 8]), (5, None), (6, []), (7, [None, 2])]


def test_badges_are_an_eleventh_total(spark):
    t = Forum(spark, user_badges=[{"id": 1}, {"id": 2}])
    tables = (t.topic_users, t.user_actions, t.post_actions, t.posts, t.topics, t.users, t.given_daily_likes, t.reaction_users)
    found = {r.metric: r.value for r in engagement_totals(*tables, t.user_badges).collect()}
    assert found.pop("badge_count") == 2
    assert found == {r.metric: r.value for r in engagement_totals(*tables).collect()} and len(found) == 10
