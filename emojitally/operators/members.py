"""Members over time, their standing, and merging duplicate accounts."""

from __future__ import annotations

from dataclasses import dataclass
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emojitally.config import LIKE_ACTION_TYPE
from emojitally.functions.columns import is_live_like, utc_date
from emojitally.operators.maintenance import recount_reactions
from emojitally.operators.sync import recount_touched
from emojitally.session import stage


# ---------------------------------------------------------------- retention

def reactor_retention(reaction_users: DataFrame, post_actions: DataFrame) -> DataFrame:
    """Per month of first activity, how many of its members react or like again in each later month (UTC).

    Likes count whether or not they were trashed later. Every cohort has a row for each month up to the last
    one in which anyone was active. The one large shuffle carries a member's distinct months, not their rows;
    what follows has one row per pair of months.
    """
    likes = post_actions.filter(F.col("post_action_type_id") == LIKE_ACTION_TYPE)
    day = utc_date("created_at")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    active = reaction_users.select("user_id", month).unionAll(likes.select("user_id", month))
    members = (active.filter("user_id is not null and month is not null")
               .groupBy("user_id").agg(F.collect_set("month").alias("months"))
               .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    cohorts = (members.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"))
               .withColumn("last", F.max(F.array_max(F.map_keys("active"))).over(Window.partitionBy(F.lit(1)))))
    size = F.element_at("active", F.col("cohort"))
    found = F.coalesce(F.try_element_at("active", F.col("month")), F.lit(0))
    return (cohorts.withColumn("month", F.explode(F.sequence("cohort", "last")))
            .select(F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1))
                    .alias("cohort_month"),
                    (F.col("month") - F.col("cohort")).alias("months_since"), size.alias("cohort_size"),
                    found.alias("active"), (found / size).alias("share")))


# ---------------------------------------------------------------- reputation

def liked_authors(post_actions: DataFrame, posts: DataFrame) -> DataFrame:
    """``liker, author, posts``: how many of an author's posts each member likes; own posts don't count."""
    likes = post_actions.filter(is_live_like()).select("post_id", F.col("user_id").alias("liker")).dropDuplicates()
    authors = posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("author"))
    return (likes.join(authors.hint("merge"), "post_id").filter(F.col("author") != F.col("liker"))
            .groupBy("liker", "author").agg(F.count(F.lit(1)).alias("posts")))


def member_reputation(post_actions: DataFrame, posts: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-12) -> DataFrame:
    """``user_id, score``: standing by who likes a member's posts; likes from well-liked members weigh more.

    A member hands ``damping`` of their score to the authors they like, in proportion to the posts liked; what
    is not handed on is shared by all. Scores are positive and add up to 1. Rounds go on until all scores
    together are within ``tolerance`` of the solution. Only two sums per round reach the driver: all joins merge
    sorted rows, as a broadcast would send the scores through the driver in every round. Without any like the
    result is empty.
    """
    pairs = stage(liked_authors(post_actions, posts))
    given = pairs.groupBy("liker").agg(F.sum("posts").alias("total"))
    links = stage(pairs.join(given.hint("merge"), "liker").select("liker", "author", (F.col("posts") / F.col("total")).alias("part")))
    scores = stage(links.select(F.col("liker").alias("user_id")).unionAll(links.select("author")).dropDuplicates()
                   .withColumn("received", F.lit(0.0)))
    n = scores.count()
    shared, left = 1 / max(n, 1), 1.0 if n else 0.0  # everybody starts with the same score
    while left > tolerance * (1 - damping):
        handed = (links.join(scores.hint("merge"), F.col("liker") == F.col("user_id"))
                  .groupBy("author").agg((damping * F.sum(F.col("part") * (F.col("received") + shared))).alias("new")))
        scores = stage(scores.select("user_id", F.col("received").alias("before"))
                       .join(handed.hint("merge"), F.col("user_id") == F.col("author"), "left")
                       .select("user_id", "before", F.coalesce("new", F.lit(0.0)).alias("received")))
        total, moved = scores.agg(F.sum("received"), F.sum(F.abs(F.col("received") - F.col("before")))).first()
        shared, left = (1 - total) / n, moved + abs(1 - total - shared * n)
    return scores.select("user_id", (F.col("received") + shared).alias("score"))


# ---------------------------------------------------------------- merging accounts

@dataclass
class MergedMembers:
    """New versions of the tables, by name, and the reaction users that gave way to another choice."""

    tables: dict[str, DataFrame]
    dropped: DataFrame


def final_targets(merges: DataFrame) -> DataFrame:
    """``source_id, target_id`` with chains followed to their end, so that the order of merges doesn't matter.

    A member merged into several others goes to the smallest id. Merges in a circle raise ValueError.
    """
    links = stage(merges.filter("source_id <> target_id").groupBy("source_id").agg(F.min("target_id").alias("target_id")))
    for _ in range(40):  # each round doubles the length of chain followed
        ahead = links.toDF("target_id", "next_id")
        if links.join(ahead, "target_id", "left_semi").isEmpty():
            return links
        links = stage(links.join(ahead, "target_id", "left")
                      .select("source_id", F.coalesce("next_id", "target_id").alias("target_id")))
    raise ValueError("some members are merged in a circle")


def _pass_on(rows: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Rows with merged members replaced by their targets; ``moved`` marks the rows that this changed."""
    rows = rows.withColumn("moved", F.lit(False))
    for column in columns:
        rows = (rows.join(merges.toDF("_source", "_target"), F.col(column) == F.col("_source"), "left")
                .withColumn(column, F.coalesce("_target", column))
                .withColumn("moved", F.col("moved") | F.col("_target").isNotNull()).drop("_source", "_target"))
    return rows


def _keep_first(rows: DataFrame, keys: list[str], *order: Column) -> tuple[DataFrame, DataFrame]:
    """(kept, dropped): where a row moved in, only the first of all rows with its keys stays.

    Rows with a NULL key stay, and so do the rows of keys that nothing moved to, repeats included.
    """
    rows = stage(rows)
    contested = stage(rows.filter("moved").select(*keys).dropDuplicates())
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked = stage(rows.join(contested, keys, "left_semi").withColumn("place", place))
    kept = rows.join(contested, keys, "left_anti").unionByName(ranked.filter("place = 1").drop("place"))
    return kept.drop("moved"), ranked.filter("place > 1").drop("place", "moved")


def _pass_on_mutes(users: DataFrame, merges: DataFrame) -> DataFrame:
    """Users whose lists of muted members name targets for merged members, each once and never the list's owner."""
    owner = ["id", "muted_user_ids"]
    muted = users.select(*owner).dropDuplicates().select("*", F.posexplode("muted_user_ids").alias("place", "muted"))
    changed = (_pass_on(muted, merges, "muted").groupBy(*owner)
               .agg(F.max("moved").alias("moved"), F.sort_array(F.collect_list(F.struct("place", "muted"))).alias("entries"))
               .filter("moved")
               .select(*owner, F.filter(F.array_distinct("entries.muted"), lambda m: ~m.eqNullSafe(F.col("id"))).alias("now")))
    return (users.join(changed, owner, "left").withColumn("muted_user_ids", F.coalesce("now", "muted_user_ids"))
            .select(*users.columns))


def merge_members(tables, merges: DataFrame) -> MergedMembers:
    """Merge duplicate accounts (``source_id`` into ``target_id``) in all stored tables.

    Reactions, likes, activity, posts, topic relations, notifications and badges pass to the target. On a post
    where the target receives a reaction, the latest of all their choices there stays; of likes, one in force
    goes before trashed ones. Emoji counters and the like counters of posts, topics, members and days that
    this touches are counted anew. Merged accounts are removed with their settings; whoever muted one now mutes
    its target. A second run changes nothing.
    """
    merges = final_targets(merges)
    latest = F.desc("created_at"), F.desc("id")
    reaction_users, dropped = _keep_first(_pass_on(tables.reaction_users, merges, "user_id"),
                                          ["user_id", "post_id"], *latest)
    is_like = F.col("post_action_type_id") == LIKE_ACTION_TYPE
    actions = _pass_on(tables.post_actions, merges, "user_id").withColumn("moved", F.col("moved") & is_like)
    likes, _ = _keep_first(actions, ["user_id", "post_id", "post_action_type_id"],
                           F.col("deleted_at").isNull().desc(), *latest)
    activity = _pass_on(tables.user_actions, merges, "user_id", "acting_user_id").withColumn(
        "moved", F.col("moved") & F.col("action_type").isin("LIKE", "WAS_LIKED"))
    activity, _ = _keep_first(activity, ["action_type", "user_id", "acting_user_id", "target_post_id"], *latest)
    likes, activity = stage(likes), stage(activity)

    sources, targets = merges.select("source_id"), merges.select("target_id").dropDuplicates()
    posts = stage(_pass_on(tables.posts, merges, "user_id").drop("moved"))
    seen = F.struct("last_visited_at", "notification_level")
    topic_users = (_pass_on(tables.topic_users, merges, "user_id").groupBy("topic_id", "user_id")
                   .agg(F.max("liked").alias("liked"), F.max(seen).alias("seen"), F.max("allowed").alias("allowed"))
                   .select("topic_id", "user_id", "liked", "seen.notification_level", "allowed", "seen.last_visited_at"))
    remaining = tables.users.join(sources, F.col("id") == F.col("source_id"), "left_anti")
    before = SimpleNamespace(
        posts=posts, topics=tables.topics, topic_users=topic_users, users=stage(_pass_on_mutes(remaining, merges)),
        given_daily_likes=tables.given_daily_likes.join(sources, F.col("user_id") == F.col("source_id"), "left_anti"))
    pairs = likes.filter(is_like).select("post_id", "user_id").dropDuplicates()
    by_target = pairs.join(targets, F.col("user_id") == F.col("target_id"), "left_semi")
    of_target = pairs.join(posts.join(targets, F.col("user_id") == F.col("target_id"), "left_semi")
                           .select(F.col("id").alias("post_id")), "post_id", "left_semi")
    counted = recount_touched(before, likes, activity, stage(by_target.unionByName(of_target).dropDuplicates()))
    return MergedMembers({
        "reaction_users": reaction_users,
        "reactions": recount_reactions(tables.reactions, reaction_users),
        "post_actions": likes,
        "user_actions": activity,
        "notifications": _pass_on(tables.notifications, merges, "user_id").drop("moved"),
        "user_badges": _pass_on(tables.user_badges, merges, "user_id").drop("moved"),
        **{name: counted[name] for name in ("posts", "topics", "users", "given_daily_likes", "topic_users")}}, dropped)
