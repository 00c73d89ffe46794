"""Ranked lists: reactor lists, activity feeds, cursors and the first-reaction badge.

All top-k lists use ``row_number() <= k`` over a window partitioned by the
list's owner. Spark plans that as a window group limit that keeps only the
first ``k`` rows per owner inside each task *before* the shuffle, so a post
or member with a very large share of reactions sends at most ``k`` rows per
task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emojitally.config import DEFAULT_SETTINGS, ReactionSettings
from emojitally.functions.columns import is_live_like
from emojitally.operators.facts import (plain_likes, post_audience, reaction_facts, with_viewer_access)


def _top(df: DataFrame, owner: list[str], order: list, k: int) -> DataFrame:
    w = Window.partitionBy(*owner).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def top_reactors(posts: DataFrame, post_actions: DataFrame, reactions: DataFrame, reaction_users: DataFrame,
                 users: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS, k: int | None = None) -> DataFrame:
    """Per post and emoji: the total and the ``k`` newest members who chose it.

    The main reaction merges plain likes (rule ``resolved``) with the users of
    main-valued emoji rows that carry a count. Rows without a post or emoji are
    left out.
    """
    k = k or settings.max_reactors
    m = settings.main
    counted = reactions.filter(F.col("reaction_users_count").isNotNull())
    facts = (reaction_facts(reaction_users, counted)
             .select(F.col("reaction_post_id").alias("post_id"), "reaction_value", "user_id",
                     "created_at", F.col("id").alias("member_id")))
    likes = (plain_likes(post_actions, reaction_users, reactions, "resolved", settings)
             .select("post_id", F.lit(m).alias("reaction_value"), "user_id", "created_at",
                     F.col("id").alias("member_id")))
    members = facts.unionByName(likes).filter(F.col("post_id").isNotNull() & F.col("reaction_value").isNotNull())
    like_counts = likes.groupBy("post_id", "reaction_value").agg(F.count(F.lit(1)).alias("n"))
    stored = counted.groupBy("post_id", "reaction_value").agg(F.sum("reaction_users_count").alias("n"))
    totals = like_counts.unionByName(stored).groupBy("post_id", "reaction_value").agg(F.sum("n").alias("count"))
    top = _top(members, ["post_id", "reaction_value"],
               [F.col("created_at").desc(), F.col("member_id").desc()], k)
    u = users.select(F.col("id").alias("user_id"), "username", "name", "avatar_template")
    return (top.join(totals, ["post_id", "reaction_value"], "left")
            .join(u, "user_id", "left")
            .select("post_id", "reaction_value", "count", "rank", "user_id", "username", "name",
                    "avatar_template", "created_at"))


def _has_first_post(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("post_number") == 1).select(F.col("topic_id").alias("fp_topic_id")).dropDuplicates()


def given_candidates(reaction_users: DataFrame, reactions: DataFrame, posts: DataFrame, topics: DataFrame,
                     categories: DataFrame, users: DataFrame, topic_users: DataFrame) -> DataFrame:
    """Every member's emoji reactions on posts they can still see, as their own feed may show them."""
    counted = reactions.filter(F.col("reaction_users_count").isNotNull())
    audience = post_audience(posts.join(_has_first_post(posts), F.col("topic_id") == F.col("fp_topic_id"), "left_semi"),
                             topics, categories)
    checked = with_viewer_access(reaction_facts(reaction_users, counted), audience, users, topic_users)
    return (checked.filter(F.col("post_live") & F.col("user_live") & F.col("can_see"))
            .select("user_id", F.col("id").alias("reaction_user_id"), "post_id", "topic_id", "reaction_value",
                    "created_at"))


def given_page(candidates: DataFrame, cursors: DataFrame | None = None,
               settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One page of every member's given-reactions feed, newest first.

    Without ``cursors`` it is the first page. ``cursors`` (user_id,
    before_reaction_user_id; one row per member) asks for the next one: only
    rows with a smaller id are looked at. Rows are sorted by time but cut by id,
    so one can be skipped or shown again when the two orders differ.
    """
    if cursors is not None:
        candidates = (candidates.join(cursors.select("user_id", "before_reaction_user_id"), "user_id")
                      .filter(F.col("reaction_user_id") < F.col("before_reaction_user_id")))
    top = _top(candidates, ["user_id"], [F.col("created_at").desc(), F.col("reaction_user_id").desc()],
               settings.page_size)
    return top.select("user_id", "rank", "reaction_user_id", "post_id", "topic_id", "reaction_value", "created_at")


def author_posts(posts: DataFrame, topics: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Live posts with the author who may read their category (private topics kept)."""
    audience = post_audience(posts, topics, categories)
    grants = users.select(F.col("id").alias("g_user_id"), "category_grants")
    return (audience.filter(F.col("author_id").isNotNull() & F.col("post_deleted_at").isNull()
                            & F.col("topic_exists") & F.col("topic_deleted_at").isNull())
            .join(grants, F.col("author_id") == F.col("g_user_id"), "left")
            .filter(~F.col("read_restricted")
                    | F.coalesce(F.array_contains("category_grants", F.col("category_id")), F.lit(False)))
            .select("post_id", "author_id"))


def _received_reactions(reaction_users: DataFrame, reactions: DataFrame, owned: DataFrame) -> DataFrame:
    counted = reactions.filter(F.col("reaction_users_count").isNotNull())
    return (reaction_facts(reaction_users, counted).join(owned, "post_id", "inner")
            .select("author_id", F.lit("reaction").alias("source"), "id", F.col("user_id").alias("actor_id"),
                    "post_id", "reaction_value", "created_at"))


def reactions_received(reaction_users: DataFrame, reactions: DataFrame, posts: DataFrame, topics: DataFrame,
                       categories: DataFrame, users: DataFrame,
                       settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """First page of every author's received-reactions feed."""
    owned = author_posts(posts, topics, categories, users)
    rows = _received_reactions(reaction_users, reactions, owned)
    top = _top(rows, ["author_id"], [F.col("created_at").desc(), F.col("id").desc()], settings.page_size)
    return top.select("author_id", "rank", F.col("id").alias("reaction_user_id"), "actor_id", "post_id",
                      "reaction_value", "created_at")


def received_rows(reaction_users: DataFrame, reactions: DataFrame, posts: DataFrame, topics: DataFrame,
                  categories: DataFrame, users: DataFrame, post_actions: DataFrame,
                  settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Everything an author's received feed can show: reactions, and plain likes as the main reaction."""
    owned = author_posts(posts, topics, categories, users)
    likes = (plain_likes(post_actions, reaction_users, reactions, "any", settings)
             .join(owned, "post_id", "inner")
             .select("author_id", F.lit("like").alias("source"), "id", F.col("user_id").alias("actor_id"),
                     "post_id", F.lit(settings.main).alias("reaction_value"), "created_at"))
    return _received_reactions(reaction_users, reactions, owned).unionByName(likes)


def received_page(rows: DataFrame, cursors: DataFrame | None = None, by_actor: bool = False,
                  settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One page of every author's received feed, newest first; likes before reactions of the same moment.

    Without ``cursors`` it is the first page. ``cursors`` has the columns of
    `feed_cursors`, one row per author, and asks for the next page: only likes
    and reactions with smaller ids are looked at (a NULL cursor sets no
    limit). Rows are sorted by time but cut by id, so one can be skipped or
    shown again when the two orders differ. With ``by_actor`` every author
    gets a page of their own for each member who reacted.
    """
    if cursors is not None:
        before = F.when(F.col("source") == "like", F.col("before_like_id")).otherwise(F.col("before_reaction_user_id"))
        rows = rows.join(cursors, "author_id").filter(before.isNull() | (F.col("id") < before))
    owner = ["author_id", "actor_id"] if by_actor else ["author_id"]
    page = _top(rows, owner, [F.col("created_at").desc(), F.col("source").asc(), F.col("id").desc()],
                settings.page_size)
    return page.select("author_id", "rank", "source", "id", "actor_id", "post_id", "reaction_value", "created_at")


def feed_cursors(feed: DataFrame) -> DataFrame:
    """Next-page cursors per author: the last like id and the last reaction id on the page."""
    return (feed.groupBy("author_id")
            .agg(F.max_by(F.when(F.col("source") == "like", F.col("id")),
                          F.when(F.col("source") == "like", F.col("rank"))).alias("before_like_id"),
                 F.max_by(F.when(F.col("source") == "reaction", F.col("id")),
                          F.when(F.col("source") == "reaction", F.col("rank"))).alias("before_reaction_user_id")))


def badge_eligible_posts(posts: DataFrame, topics: DataFrame, categories: DataFrame) -> DataFrame:
    """Live regular posts in live, public, unrestricted topics."""
    return (post_audience(posts, topics, categories)
            .filter(F.col("post_deleted_at").isNull() & (F.col("post_type") == "regular")
                    & F.col("topic_exists") & F.col("topic_deleted_at").isNull()
                    & ~F.col("is_private") & ~F.col("read_restricted"))
            .select("post_id"))


def first_reaction_badge(reaction_users: DataFrame, eligible_posts: DataFrame,
                         existing_holders: DataFrame | None = None) -> DataFrame:
    """Each member's earliest reaction on an eligible post, granted once.

    ``existing_holders`` (a ``user_id`` column) are skipped, so an incremental
    run over a batch of posts never grants a badge twice. The earliest row per
    member is a ``min_by`` aggregate, combined inside each task first.
    """
    cands = reaction_users.join(eligible_posts, "post_id", "left_semi")
    if existing_holders is not None:
        cands = cands.join(existing_holders.select("user_id"), "user_id", "left_anti")
    return (cands.filter(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.min_by(F.struct(F.col("created_at").alias("granted_at"), "post_id"),
                          F.struct("created_at", "id")).alias("g"))
            .select("user_id", "g.granted_at", "g.post_id"))


FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_feed_json(reaction_users: DataFrame, reactions: DataFrame, users: DataFrame, posts: DataFrame,
                     topics: DataFrame) -> DataFrame:
    """One nested JSON record per reaction: the member, the post with its topic title, and the emoji."""
    r = reactions.select(F.col("id").alias("r_id"), F.struct(
        F.col("id"), F.col("post_id"), F.lit("emoji").alias("reaction_type"), F.col("reaction_value"),
        F.col("reaction_users_count"), F.col("created_at")).alias("reaction"))
    u = users.select(F.col("id").alias("u_id"), F.struct("id", "username", "name", "avatar_template").alias("user"))
    t = topics.select(F.col("id").alias("t_id"), F.col("title").alias("topic_title"))
    p = (posts.join(t, posts["topic_id"] == F.col("t_id"), "left")
         .select(F.col("id").alias("p_id"), F.struct("id", "post_number", "topic_id", "topic_title", "user_id",
                                                      "excerpt").alias("post")))
    j = (reaction_users.join(r, F.col("reaction_id") == F.col("r_id"), "inner")
         .join(u, F.col("user_id") == F.col("u_id"), "left")
         .join(p, F.col("post_id") == F.col("p_id"), "left"))
    record = F.struct("id", "user_id", "post_id", "created_at", "user", "post", "reaction")
    return j.select("id", F.to_json(record, {"ignoreNullFields": "false", "timeZone": "UTC",
                                             "timestampFormat": FEED_TIME_FORMAT}).alias("json"))


__all__ = ["top_reactors", "given_candidates", "given_page", "reactions_received", "received_rows",
           "received_page", "feed_cursors",
           "badge_eligible_posts", "first_reaction_badge", "export_feed_json", "author_posts", "is_live_like"]
