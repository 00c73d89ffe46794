"""Row-level facts: classification, likes, visibility and the reaction fact table.

A member's single choice on a post is stored in up to three places: an emoji
row plus a reaction-user row, a like action, or both (a "shadow" like behind
an emoji that counts as a like). The operators here join those places on the
``(post_id, user_id)`` pair. Joining on the pair rather than on ``post_id``
alone keeps a popular post from landing in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emojitally.config import DEFAULT_SETTINGS, ReactionSettings
from emojitally.functions.columns import in_values, is_live_like, ts_minus


# ---------------------------------------------------------------- projections

def classify_reactions(reactions: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Label each emoji row main / excluded / counting / retired, first match wins."""
    v = F.col("reaction_value")
    kind = (F.when(v == settings.main, "main")
            .when(in_values(v, settings.excluded_from_like), "excluded")
            .when(in_values(v, settings.counting), "counting")
            .otherwise("retired"))
    return reactions.withColumns({
        "kind": kind,
        "is_valid": F.coalesce(in_values(v, settings.valid), F.lit(False)),
    })


def live_likes(post_actions: DataFrame) -> DataFrame:
    """Like actions in force: type like and not trashed."""
    return post_actions.filter(is_live_like())


def known_emoji_reactions(reactions: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Emoji rows whose emoji still exists (not NULL, not in the deleted set)."""
    v = F.col("reaction_value")
    return reactions.filter(v.isNotNull() & ~in_values(v, settings.deleted_emoji))


def undo_eligibility(reaction_users: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS,
                     as_of: datetime | Column | None = None) -> DataFrame:
    """``can_undo`` is true while the reaction is younger than the undo window.

    ``as_of`` defaults to the newest reaction in the table, evaluated once as a
    scalar subquery rather than a join.
    """
    if as_of is None:
        as_of = reaction_users.select(F.max("created_at")).scalar()
    elif isinstance(as_of, datetime):
        as_of = F.lit(as_of)
    cutoff = ts_minus(as_of, settings.undo_window.total_seconds())
    return reaction_users.withColumn("can_undo", F.coalesce(F.col("created_at") > cutoff, F.lit(False)))


# ---------------------------------------------------------------- visibility

def post_audience(posts: DataFrame, topics: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per post with what decides who may see it.

    This joins dimension tables only; the result is joined to fact rows once.
    ``categories`` has a fixed, small size and is broadcast.
    """
    t = topics.select(
        F.col("id").alias("t_id"), F.col("category_id"), F.col("is_private"),
        F.col("deleted_at").alias("topic_deleted_at"), F.col("title").alias("topic_title"))
    c = categories.select(F.col("id").alias("c_id"), F.col("read_restricted"))
    return (posts.select(
                F.col("id").alias("post_id"), "topic_id", F.col("user_id").alias("author_id"),
                "post_number", "post_type", F.col("deleted_at").alias("post_deleted_at"))
            .join(t, F.col("topic_id") == F.col("t_id"), "left")
            .join(F.broadcast(c), F.col("category_id") == F.col("c_id"), "left")
            .withColumn("topic_exists", F.col("t_id").isNotNull())
            .withColumn("read_restricted", F.coalesce(F.col("read_restricted"), F.lit(False)))
            .withColumn("is_private", F.coalesce(F.col("is_private"), F.lit(False)))
            .drop("t_id", "c_id"))


def allowed_topic_members(topic_users: DataFrame) -> DataFrame:
    """Distinct ``(topic_id, user_id)`` pairs invited to a private topic."""
    return (topic_users.filter(F.col("allowed"))
            .select(F.col("topic_id").alias("a_topic_id"), F.col("user_id").alias("a_user_id"))
            .dropDuplicates())


def with_viewer_access(pairs: DataFrame, audience: DataFrame, users: DataFrame,
                       topic_users: DataFrame, user_col: str = "user_id",
                       post_col: str = "post_id") -> DataFrame:
    """Attach the post's audience and the viewer's rights to each row of ``pairs``.

    Adds ``user_live``, ``post_live`` (post and topic exist and are not deleted),
    ``post_found``, ``post_or_topic_deleted`` and ``can_see`` (the whisper,
    private-topic and restricted-category rules). Each join is on a key of a
    dimension table, so the fact side shuffles at most once per key.
    """
    u = users.select(F.col("id").alias("u_id"), F.col("sees_whispers"),
                     F.col("category_grants"), F.col("deleted_at").alias("user_deleted_at"))
    a = audience.withColumnRenamed("post_id", "aud_post_id")
    allowed = allowed_topic_members(topic_users)
    joined = (pairs
              .join(a, F.col(post_col) == F.col("aud_post_id"), "left")
              .join(u, F.col(user_col) == F.col("u_id"), "left")
              .join(allowed, (F.col("topic_id") == F.col("a_topic_id")) & (F.col(user_col) == F.col("a_user_id")),
                    "left"))
    whisper_ok = (F.col("post_type") != "whisper") | F.coalesce(F.col("sees_whispers"), F.lit(False))
    private_ok = ~F.col("is_private") | F.col("a_topic_id").isNotNull()
    restricted_ok = ~F.col("read_restricted") | F.coalesce(
        F.array_contains(F.col("category_grants"), F.col("category_id")), F.lit(False))
    return (joined
            .withColumn("user_live", F.col("u_id").isNotNull() & F.col("user_deleted_at").isNull())
            .withColumn("post_found", F.col("aud_post_id").isNotNull())
            .withColumn("post_or_topic_deleted",
                        F.col("post_deleted_at").isNotNull() | F.col("topic_deleted_at").isNotNull())
            .withColumn("post_live", F.col("post_found") & F.col("topic_exists")
                        & ~F.col("post_or_topic_deleted"))
            .withColumn("can_see", F.coalesce(whisper_ok & private_ok & restricted_ok, F.lit(False)))
            .drop("aud_post_id", "u_id", "a_topic_id", "a_user_id", "sees_whispers", "user_deleted_at"))


def visible_posts(reaction_users: DataFrame, post_actions: DataFrame, posts: DataFrame, topics: DataFrame,
                  categories: DataFrame, users: DataFrame, topic_users: DataFrame) -> DataFrame:
    """For each member who reacted to or liked a post: may they still see it?"""
    pairs = (reaction_users.select("user_id", "post_id")
             .unionByName(post_actions.select("user_id", "post_id"))
             .filter(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())
             .dropDuplicates())
    audience = post_audience(posts, topics, categories)
    checked = with_viewer_access(pairs, audience, users, topic_users)
    return checked.select(
        F.col("user_id").alias("viewer_id"), "post_id",
        (F.col("user_live") & F.col("post_live") & F.col("can_see")).alias("visible"))


# ---------------------------------------------------------------- joins

def reaction_facts(reaction_users: DataFrame, reactions: DataFrame) -> DataFrame:
    """Each member's reaction with its emoji row; orphan reaction users are dropped."""
    r = reactions.select(
        F.col("id").alias("r_id"), F.col("post_id").alias("reaction_post_id"),
        "reaction_value", "reaction_users_count")
    return (reaction_users.select("id", "reaction_id", "user_id", "post_id", "created_at")
            .join(r, F.col("reaction_id") == F.col("r_id"), "inner")
            .drop("r_id"))


PLAIN_LIKE_RULES = ("summary", "valid", "resolved", "any", "counting")


def like_blockers(reaction_users: DataFrame, reactions: DataFrame, rule: str,
                  settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The ``(post_id, user_id)`` pairs whose reaction hides a live like under ``rule``.

    summary  : a known emoji with a stored count, not excluded (keyed by the emoji row's post)
    valid    : a reaction whose emoji row is valued in V (keyed by the reaction user's post)
    resolved : a reaction that joins to any emoji row (keyed by the reaction user's post)
    any      : any reaction-user row at all, orphans included
    counting : a known emoji in C (keyed by the emoji row's post)
    """
    if rule not in PLAIN_LIKE_RULES:
        raise ValueError(f"unknown plain-like rule {rule!r}; expected one of {PLAIN_LIKE_RULES}")
    if rule == "any":
        return reaction_users.select("post_id", "user_id")
    facts = reaction_facts(reaction_users, reactions)
    v = F.col("reaction_value")
    if rule == "summary":
        keep = (F.col("reaction_users_count").isNotNull() & v.isNotNull()
                & ~in_values(v, settings.deleted_emoji) & ~in_values(v, settings.excluded_from_like))
        return facts.filter(keep).select(F.col("reaction_post_id").alias("post_id"), "user_id")
    if rule == "counting":
        keep = in_values(v, settings.counting) & ~in_values(v, settings.deleted_emoji)
        return facts.filter(keep).select(F.col("reaction_post_id").alias("post_id"), "user_id")
    if rule == "valid":
        return facts.filter(in_values(v, settings.valid)).select("post_id", "user_id")
    return facts.select("post_id", "user_id")


def plain_likes(post_actions: DataFrame, reaction_users: DataFrame, reactions: DataFrame,
                rule: str, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Live likes with no reaction of the kind ``rule`` names on the same pair.

    Written as a left anti join on the pair: Catalyst keeps it a sort-merge or
    hash anti join and never expands a correlated ``NOT IN``.
    """
    blockers = like_blockers(reaction_users, reactions, rule, settings).filter(
        F.col("post_id").isNotNull() & F.col("user_id").isNotNull())
    return live_likes(post_actions).join(blockers, ["post_id", "user_id"], "left_anti")


def likers_without_reaction(post_actions: DataFrame, reaction_users: DataFrame) -> DataFrame:
    """Distinct likers of each post who left no reaction of any kind on it."""
    pairs = live_likes(post_actions).select("post_id", "user_id").dropDuplicates()
    return pairs.join(reaction_users.select("post_id", "user_id"), ["post_id", "user_id"], "left_anti")


def activity_without_reactions(user_actions: DataFrame, reaction_users: DataFrame) -> DataFrame:
    """Activity rows whose actor did not also react to the target post."""
    ru = reaction_users.select(F.col("post_id").alias("_p"), F.col("user_id").alias("_u"))
    cond = (F.col("target_post_id") == F.col("_p")) & (F.col("acting_user_id") == F.col("_u"))
    return user_actions.join(ru, cond, "left_anti")


def shadow_likes(post_actions: DataFrame, reaction_users: DataFrame, reactions: DataFrame,
                 settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pairs each live like with the counting emoji reaction that caused it."""
    facts = (reaction_facts(reaction_users, reactions)
             .filter(in_values("reaction_value", settings.counting))
             .select("post_id", "user_id", F.col("id").alias("reaction_user_id"), "reaction_value"))
    likes = live_likes(post_actions).select("post_id", "user_id", F.col("id").alias("post_action_id"))
    return likes.join(facts, ["post_id", "user_id"], "inner").select(
        "post_id", "post_action_id", "user_id", "reaction_user_id", "reaction_value")


def viewer_used_main(post_actions: DataFrame, reaction_users: DataFrame, reactions: DataFrame,
                     settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """For each live like pair: is it a plain use of the main reaction?"""
    pairs = live_likes(post_actions).select("post_id", "user_id").dropDuplicates()
    blockers = (like_blockers(reaction_users, reactions, "counting", settings)
                .dropDuplicates().withColumn("_blocked", F.lit(True)))
    return (pairs.join(blockers, ["post_id", "user_id"], "left")
            .select("post_id", "user_id", F.col("_blocked").isNull().alias("used_main")))


def viewer_reaction(reactions: DataFrame, reaction_users: DataFrame, post_actions: DataFrame,
                    settings: ReactionSettings = DEFAULT_SETTINGS,
                    as_of: datetime | Column | None = None) -> DataFrame:
    """The choice each member shows on each post: their emoji, else M for a live like.

    With several emoji reactions on one pair the one with the smallest emoji-row
    id wins. Rows without a member or post are left out. ``as_of`` defaults to
    the newest reaction or action in the data.
    """
    if as_of is None:
        newest = (reaction_users.select("created_at")
                  .unionByName(post_actions.select("created_at"))
                  .select(F.max("created_at")))
        as_of = newest.scalar()
    elif isinstance(as_of, datetime):
        as_of = F.lit(as_of)
    cutoff = ts_minus(as_of, settings.undo_window.total_seconds())
    v = F.col("reaction_value")
    chosen = (reaction_facts(reaction_users, reactions)
              .filter(F.col("reaction_users_count").isNotNull() & v.isNotNull()
                      & ~in_values(v, settings.deleted_emoji))
              .groupBy(F.col("reaction_post_id").alias("post_id"), "user_id")
              .agg(F.min_by(F.struct(v.alias("value"), F.col("created_at").alias("at")),
                            F.struct("reaction_id", "id")).alias("r")))
    liked = (live_likes(post_actions).groupBy("post_id", "user_id")
             .agg(F.max("created_at").alias("like_at")))
    both = (chosen.join(liked, ["post_id", "user_id"], "full_outer")
            .filter(F.col("post_id").isNotNull() & F.col("user_id").isNotNull()))
    return both.select(
        "post_id", "user_id",
        F.coalesce(F.col("r.value"), F.lit(settings.main)).alias("reaction_value"),
        F.lit("emoji").alias("type"),
        F.coalesce(F.coalesce(F.col("r.at"), F.col("like_at")) > cutoff, F.lit(False)).alias("can_undo"))


# ---------------------------------------------------------------- mentions

MENTION_PATTERN = r"@[\p{L}0-9._]+"


def resolve_mentions(posts: DataFrame, users: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Replace each ``@name`` in excerpts by the member's full name, ignoring case.

    The excerpt is cut at the mentions with ``split`` and the mentions are read
    with ``regexp_extract_all`` (the same Java pattern, so parts and mentions
    interleave exactly). Names are looked up with one join on the lower-cased
    username and re-assembled with ``zip_with``; the whole text is processed.
    With ``groups``, a name that no named member has becomes the full name of the group called so.
    """
    base = posts.filter(F.col("excerpt").isNotNull()).select(F.col("id").alias("post_id"), "excerpt")
    mentions = (base.select("post_id", F.explode(F.array_distinct(
                    F.transform(F.regexp_extract_all("excerpt", F.lit(f"({MENTION_PATTERN})"), 1),
                                lambda m: F.lower(F.substring(m, 2, 1 << 30))))).alias("handle")))
    names = (users.filter(F.col("name").isNotNull() & (F.col("name") != ""))
             .select(F.lower("username").alias("handle"), F.col("name").alias("full_name"))
             .dropDuplicates(["handle"]))
    if groups is not None:
        titles = (groups.filter(F.trim("full_name") != "").groupBy(F.lower("name").alias("handle"))
                  .agg(F.min_by("full_name", "id").alias("full_name")))
        names = names.unionByName(titles.join(names, "handle", "left_anti"))
    lookup = (mentions.join(names, "handle", "inner")
              .groupBy("post_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("handle", "full_name"))).alias("names")))
    parts = F.split(F.col("excerpt"), MENTION_PATTERN, -1)
    found = F.regexp_extract_all(F.col("excerpt"), F.lit(f"({MENTION_PATTERN})"), 1)
    replaced = F.transform(found, lambda m: F.coalesce(
        F.concat(F.lit("@"), F.element_at(F.col("names"), F.lower(F.substring(m, 2, 1 << 30)))), m))
    rebuilt = F.concat(
        F.element_at(parts, 1),
        F.array_join(F.zip_with(replaced, F.slice(parts, 2, F.size(parts)), lambda a, b: F.concat(a, b)), ""))
    return (base.join(lookup, "post_id", "left")
            .select("post_id", F.when(F.col("names").isNull(), F.col("excerpt")).otherwise(rebuilt).alias("excerpt")))
