"""Like reconciliation: make likes, activity rows and counters agree with the reactions.

When the set of reactions excluded from counting as a like changes, stored
likes become stale. The reconciliation adds missing likes, restores trashed
ones, trashes likes behind excluded reactions, fixes the activity stream and
recounts every derived counter, but only for the posts, topics and members it
touched. Nothing here is an in-place update: each step returns the new
version of a table, and the affected keys stay in DataFrames (semi joins), so
no id list ever travels through the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.config import DEFAULT_SETTINGS, LIKE_ACTION_TYPE, ReactionSettings, utc
from emojitally.functions.columns import in_values, is_live_like, utc_date
from emojitally.operators.aggregates import engagement_totals, totals_diff
from emojitally.operators.facts import reaction_facts
from emojitally.session import stage

SYNC_AS_OF = utc(2025, 1, 1)
POST_ACTION_COLUMNS = ("id", "post_id", "user_id", "post_action_type_id", "created_at", "updated_at",
                       "deleted_at", "deleted_by_id")
USER_ACTION_COLUMNS = ("id", "action_type", "user_id", "acting_user_id", "target_post_id", "target_topic_id",
                       "created_at", "updated_at")


def _reaction_pairs(reaction_users: DataFrame, reactions: DataFrame, excluded: bool,
                    settings: ReactionSettings) -> DataFrame:
    """Reaction-user rows whose emoji row is (or is not) excluded from liking."""
    facts = reaction_facts(reaction_users, reactions)
    in_x = in_values("reaction_value", settings.excluded_from_like)
    return facts.filter(in_x if excluded else ~in_x)


def backfill_missing_likes(reaction_users: DataFrame, reactions: DataFrame, post_actions: DataFrame,
                           settings: ReactionSettings = DEFAULT_SETTINGS,
                           every_action: DataFrame | None = None) -> DataFrame:
    """A new like for each pair whose liking reaction has no like row at all (live or trashed).

    Only like actions block the backfill; a flag on the pair does not. The new
    id is the table's largest id plus the source reaction-user id, so reruns
    give the same ids and no id collides. Where ``post_actions`` is only a part of
    the table, ``every_action`` is the whole.
    """
    likes = post_actions.filter(F.col("post_action_type_id") == LIKE_ACTION_TYPE).select("post_id", "user_id")
    sources = (_reaction_pairs(reaction_users, reactions, False, settings)
               .join(likes, ["post_id", "user_id"], "left_anti")
               .filter(F.col("post_id").isNotNull() & F.col("user_id").isNotNull()))
    firsts = (reaction_users.join(sources.select(F.col("id").alias("src_id")), F.col("id") == F.col("src_id"),
                                  "left_semi")
              .groupBy("post_id", "user_id")
              .agg(F.min_by(F.struct("id", "created_at", "updated_at"), F.col("id")).alias("s")))
    every_action = post_actions if every_action is None else every_action
    base_id = F.coalesce(every_action.select(F.max("id")).scalar(), F.lit(0))
    return firsts.select(
        (base_id + F.col("s.id")).alias("id"), "post_id", "user_id",
        F.lit(LIKE_ACTION_TYPE).alias("post_action_type_id"),
        F.col("s.created_at").alias("created_at"), F.col("s.updated_at").alias("updated_at"),
        F.lit(None).cast("timestamp").alias("deleted_at"), F.lit(None).cast("bigint").alias("deleted_by_id"))


def recover_trashed_likes(post_actions: DataFrame, reaction_users: DataFrame, reactions: DataFrame,
                          settings: ReactionSettings = DEFAULT_SETTINGS,
                          as_of: datetime = SYNC_AS_OF) -> DataFrame:
    """Trashed likes whose member holds a reaction that counts as a like, restored."""
    pairs = _reaction_pairs(reaction_users, reactions, False, settings).select("post_id", "user_id")
    trashed = post_actions.filter((F.col("post_action_type_id") == LIKE_ACTION_TYPE)
                                  & F.col("deleted_at").isNotNull())
    return (trashed.join(pairs, ["post_id", "user_id"], "left_semi")
            .withColumns({"deleted_at": F.lit(None).cast("timestamp"),
                          "deleted_by_id": F.lit(None).cast("bigint"),
                          "updated_at": F.lit(as_of).cast("timestamp")})
            .select(*POST_ACTION_COLUMNS))


def trash_excluded_likes(post_actions: DataFrame, reaction_users: DataFrame, reactions: DataFrame,
                         settings: ReactionSettings = DEFAULT_SETTINGS,
                         as_of: datetime = SYNC_AS_OF) -> DataFrame:
    """Live likes whose member's reaction is excluded from liking, trashed at ``as_of``."""
    if not settings.excluded_from_like:
        return post_actions.limit(0).select(*POST_ACTION_COLUMNS)
    pairs = _reaction_pairs(reaction_users, reactions, True, settings).select("post_id", "user_id")
    return (post_actions.filter(is_live_like())
            .join(pairs, ["post_id", "user_id"], "left_semi")
            .withColumns({"deleted_at": F.lit(as_of).cast("timestamp"),
                          "updated_at": F.lit(as_of).cast("timestamp")})
            .select(*POST_ACTION_COLUMNS))


def _post_authors(posts: DataFrame) -> DataFrame:
    return posts.select(F.col("id").alias("post_id"), F.col("topic_id"), F.col("user_id").alias("author_id"))


def backfill_user_actions(new_likes: DataFrame, posts: DataFrame, user_actions: DataFrame) -> DataFrame:
    """LIKE and WAS_LIKED rows for new or restored likes, skipping rows that already exist.

    Posts without an author get neither row. One like yields two rows through
    an ``explode`` of two structs; the existence check is an anti join on the
    full five-column key. Each key is made once, dated by its earliest like;
    ``like_id`` (that like's id) is kept so that new rows can be numbered.
    """
    j = (new_likes.select("post_id", "user_id", "created_at", F.col("id").alias("like_id"))
         .join(_post_authors(posts), "post_id", "inner").filter(F.col("author_id").isNotNull()))

    def row(kind: str, owner: str):
        return F.struct(F.lit(kind).alias("action_type"), F.col(owner).alias("user_id"),
                        F.col("user_id").alias("acting_user_id"), F.col("post_id").alias("target_post_id"),
                        F.col("topic_id").alias("target_topic_id"), F.col("created_at").alias("created_at"),
                        F.col("like_id").alias("like_id"))

    rows = j.select(F.explode(F.array(row("LIKE", "user_id"), row("WAS_LIKED", "author_id"))).alias("r")).select("r.*")
    key = ["action_type", "user_id", "acting_user_id", "target_post_id", "target_topic_id"]
    return (rows.join(user_actions.select(*key), key, "left_anti")
            .groupBy(*key).agg(F.min_by(F.struct("created_at", "like_id"), F.struct("created_at", "like_id"))
                               .alias("first"))
            .select(*key, "first.created_at", "first.like_id"))


def number_user_actions(new_rows: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Give new activity rows ids above the table's largest id, deterministically.

    A key maps to one liked ``(post, member)`` pair and so to one like id: the
    new id is the table's largest id plus twice that like id, plus one for the
    WAS_LIKED row. No global ordering (and so no single-partition window) is needed.
    """
    base_id = F.coalesce(user_actions.select(F.max("id")).scalar(), F.lit(0))
    kind = F.when(F.col("action_type") == "WAS_LIKED", 1).otherwise(0)
    return new_rows.select((base_id + 2 * F.col("like_id") + kind).alias("id"), "action_type", "user_id",
                           "acting_user_id", "target_post_id", "target_topic_id", "created_at",
                           F.col("created_at").alias("updated_at"))


def delete_excluded_user_actions(trashed: DataFrame, posts: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Activity rows that belong to trashed likes: their LIKE rows and their WAS_LIKED rows."""
    t = trashed.select(F.col("post_id").alias("t_post"), F.col("user_id").alias("t_user")).dropDuplicates()
    liked = user_actions.filter(F.col("action_type") == "LIKE").join(
        t, (F.col("target_post_id") == F.col("t_post")) & (F.col("acting_user_id") == F.col("t_user")),
        "left_semi")
    ta = (t.join(_post_authors(posts).select(F.col("post_id").alias("t_post"), "author_id"), "t_post", "inner")
          .dropDuplicates())
    was = user_actions.filter(F.col("action_type") == "WAS_LIKED").join(
        ta, (F.col("target_post_id") == F.col("t_post")) & (F.col("acting_user_id") == F.col("t_user"))
        & (F.col("user_id") == F.col("author_id")), "left_semi")
    return liked.unionByName(was)


def apply_like_changes(post_actions: DataFrame, inserted: DataFrame, recovered: DataFrame,
                       trashed: DataFrame) -> DataFrame:
    """The like table after a sync: inserted rows added, recovered and trashed rows replaced."""
    changed = recovered.unionByName(trashed)
    # A row both recovered and then trashed ends trashed: trashed rows win.
    changed = (changed.withColumn("_o", F.col("deleted_at").isNotNull().cast("int"))
               .groupBy("id").agg(F.max_by(F.struct(*POST_ACTION_COLUMNS), F.col("_o")).alias("c"))
               .select("c.*"))
    kept = post_actions.select(*POST_ACTION_COLUMNS).join(changed.select("id"), "id", "left_anti")
    return kept.unionByName(changed).unionByName(inserted.select(*POST_ACTION_COLUMNS))


def affected_posts(changed_likes: DataFrame, posts: DataFrame) -> DataFrame:
    return (changed_likes.select("post_id").dropDuplicates()
            .join(posts.select(F.col("id").alias("post_id")), "post_id", "left_semi"))


def recount_post_likes(likes_after: DataFrame, affected: DataFrame) -> DataFrame:
    """Live likes per affected post in the synced like table; 0 when none."""
    counts = (likes_after.filter(is_live_like()).join(affected, "post_id", "left_semi")
              .groupBy("post_id").agg(F.count(F.lit(1)).alias("n")))
    return affected.join(counts, "post_id", "left").select(
        "post_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("like_count"))


def recount_topic_likes(posts: DataFrame, topics: DataFrame, post_counts: DataFrame) -> DataFrame:
    """Like totals of topics that contain an affected post, summed over all their posts."""
    p = (posts.select(F.col("id").alias("post_id"), "topic_id", F.col("like_count").alias("stored"))
         .join(post_counts, "post_id", "left")
         .withColumn("n", F.coalesce(F.col("like_count"), F.col("stored"), F.lit(0))))
    touched = p.filter(F.col("like_count").isNotNull()).select("topic_id").dropDuplicates()
    sums = p.join(touched, "topic_id", "left_semi").groupBy("topic_id").agg(F.sum("n").alias("like_count"))
    return sums.join(topics.select(F.col("id").alias("topic_id")), "topic_id", "left_semi").select(
        "topic_id", F.col("like_count").cast("bigint"))


def affected_members(changed_likes: DataFrame, posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(actors, authors) touched by changed likes, each a distinct ``user_id`` column."""
    actors = changed_likes.select("user_id").filter(F.col("user_id").isNotNull()).dropDuplicates()
    authors = (changed_likes.select("post_id").dropDuplicates().join(_post_authors(posts), "post_id", "inner")
               .select(F.col("author_id").alias("user_id")).filter(F.col("user_id").isNotNull()).dropDuplicates())
    return actors, authors


def recount_user_stats(activity_after: DataFrame, users: DataFrame, actors: DataFrame,
                       authors: DataFrame) -> DataFrame:
    """likes_given (for actors) and likes_received (for authors) recounted from activity."""
    given = (activity_after.filter(F.col("action_type") == "LIKE").join(actors, "user_id", "left_semi")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("g")))
    received = (activity_after.filter(F.col("action_type") == "WAS_LIKED").join(authors, "user_id", "left_semi")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("r")))
    touched = actors.withColumn("is_actor", F.lit(True)).join(
        authors.withColumn("is_author", F.lit(True)), "user_id", "full_outer")
    u = users.select(F.col("id").alias("user_id"), "likes_given", "likes_received")
    return (u.join(touched, "user_id", "inner").join(given, "user_id", "left").join(received, "user_id", "left")
            .select("user_id",
                    F.when(F.col("is_actor"), F.coalesce(F.col("g"), F.lit(0))).otherwise(F.col("likes_given"))
                    .cast("bigint").alias("likes_given"),
                    F.when(F.col("is_author"), F.coalesce(F.col("r"), F.lit(0))).otherwise(F.col("likes_received"))
                    .cast("bigint").alias("likes_received")))


def recount_daily_likes(activity_after: DataFrame, given_daily_likes: DataFrame, touched: DataFrame) -> DataFrame:
    """The new per-day likes-given table: affected members rebuilt from activity, others unchanged."""
    rebuilt = (activity_after.filter(F.col("action_type") == "LIKE").join(touched, "user_id", "left_semi")
               .groupBy("user_id", utc_date("created_at").alias("given_date"))
               .agg(F.count(F.lit(1)).alias("likes_given")))
    kept = given_daily_likes.select("user_id", "given_date", "likes_given").join(touched, "user_id", "left_anti")
    return kept.unionByName(rebuilt)


def refresh_topic_liked(changed_likes: DataFrame, posts: DataFrame, likes_after: DataFrame) -> DataFrame:
    """Whether each touched member still has a live like anywhere in each touched topic."""
    pa = _post_authors(posts).select("post_id", "topic_id")
    pairs = changed_likes.select("post_id", "user_id").join(pa, "post_id", "inner").select(
        "topic_id", "user_id").dropDuplicates()
    live = (likes_after.filter(is_live_like()).select("post_id", "user_id").join(pa, "post_id", "inner")
            .select("topic_id", "user_id").dropDuplicates().withColumn("_live", F.lit(True)))
    return pairs.join(live, ["topic_id", "user_id"], "left").select(
        "topic_id", "user_id", F.coalesce(F.col("_live"), F.lit(False)).alias("liked"))


@dataclass
class SyncResult:
    """The synced tables and the changes that produced them."""

    post_actions: DataFrame
    user_actions: DataFrame
    posts: DataFrame
    topics: DataFrame
    users: DataFrame
    given_daily_likes: DataFrame
    topic_users: DataFrame
    inserted: DataFrame
    recovered: DataFrame
    trashed: DataFrame
    new_user_actions: DataFrame
    deleted_user_actions: DataFrame
    post_counts: DataFrame
    topic_counts: DataFrame
    user_stats: DataFrame
    topic_liked: DataFrame


def staged_changes(frames: dict[str, DataFrame], cp) -> dict[str, DataFrame]:
    """Stage several change sets of one schema as one table (one job), then split it again."""
    names = list(frames)
    tagged = None
    for name in names:
        part = frames[name].withColumn("_kind", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    staged = cp(tagged)
    return {name: staged.filter(F.col("_kind") == name).drop("_kind") for name in names}


@dataclass
class SettledChanges:
    """The like and activity changes of a sync, stored, and the two tables after it."""

    inserted: DataFrame
    recovered: DataFrame
    trashed: DataFrame
    likes_after: DataFrame
    new_user_actions: DataFrame
    deleted_user_actions: DataFrame
    activity_after: DataFrame

    def pairs(self) -> DataFrame:
        return changed_pairs(self.inserted, self.recovered, self.trashed)


def changed_pairs(inserted: DataFrame, recovered: DataFrame, trashed: DataFrame) -> DataFrame:
    pair = ["post_id", "user_id"]
    return inserted.select(*pair).unionByName(recovered.select(*pair)).unionByName(trashed.select(*pair))


def pairs_changed_since(tables, since: datetime) -> DataFrame:
    """``post_id, user_id`` of pairs whose likes, reactions or emoji rows changed at or after a time."""
    def changed(*columns: str) -> F.Column:
        return F.greatest(*columns) >= F.lit(since).cast("timestamp")  # greatest ignores nulls

    pair = ["post_id", "user_id"]
    likes = tables.post_actions.filter((F.col("post_action_type_id") == LIKE_ACTION_TYPE)
                                       & changed("created_at", "updated_at", "deleted_at"))
    users = tables.reaction_users
    emoji = tables.reactions.filter(changed("created_at", "updated_at")).select(F.col("id").alias("reaction_id"))
    return (likes.select(*pair).unionByName(users.filter(changed("created_at", "updated_at")).select(*pair))
            .unionByName(users.join(emoji, "reaction_id", "left_semi").select(*pair))
            .dropna().distinct())


def like_change_report(result: SyncResult) -> DataFrame:
    """Per pair whose likes a sync changed: how many it created, recovered and trashed, and how many are live now."""
    pair = ["post_id", "user_id"]
    kinds = {"created": result.inserted, "recovered": result.recovered, "trashed": result.trashed}
    changes = None
    for kind, rows in kinds.items():
        part = rows.select(*pair, F.lit(kind).alias("kind"))
        changes = part if changes is None else changes.unionByName(part)
    counts = changes.groupBy(*pair).agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in kinds])
    live = (result.post_actions.filter(is_live_like()).join(counts, pair, "left_semi")
            .groupBy(*pair).agg(F.count("*").alias("n")))
    return counts.join(live, pair, "left").select(*pair, *kinds, F.coalesce("n", F.lit(0)).alias("live_likes"))


def settle_changes(tables, settings: ReactionSettings = DEFAULT_SETTINGS, as_of: datetime = SYNC_AS_OF,
                   checkpoint=None, pairs: DataFrame | None = None) -> SettledChanges:
    """Run the like and activity steps in order, each on the tables the steps before it left.

    With ``pairs`` (``post_id, user_id``) only these are looked at.

    A like just created or recovered is trashed again, with its activity, when
    the member also holds an excluded reaction on the post.
    """
    cp = checkpoint or stage
    ru, r, pa, ua, posts = (tables.reaction_users, tables.reactions, tables.post_actions,
                            tables.user_actions, tables.posts)
    looked_at = pa
    if pairs is not None:
        ru, looked_at = (frame.join(pairs, ["post_id", "user_id"], "left_semi") for frame in (ru, pa))
    inserted = backfill_missing_likes(ru, r, looked_at, settings, pa)
    recovered = recover_trashed_likes(looked_at, ru, r, settings, as_of)
    likes_mid = apply_like_changes(looked_at, inserted, recovered, recovered.limit(0))
    trashed = trash_excluded_likes(likes_mid, ru, r, settings, as_of)
    likes = staged_changes({"inserted": inserted.select(*POST_ACTION_COLUMNS), "recovered": recovered,
                            "trashed": trashed}, cp)
    inserted, recovered, trashed = likes["inserted"], likes["recovered"], likes["trashed"]
    likes_mid = apply_like_changes(pa, inserted, recovered, recovered.limit(0))
    likes_after = apply_like_changes(likes_mid, inserted.limit(0), trashed.limit(0), trashed)
    new_ua = number_user_actions(backfill_user_actions(inserted.unionByName(recovered), posts, ua), ua)
    ua_mid = ua.select(*USER_ACTION_COLUMNS).unionByName(new_ua)
    deleted = delete_excluded_user_actions(trashed, posts, ua_mid).select(*USER_ACTION_COLUMNS)
    activity = staged_changes({"new": new_ua, "deleted": deleted}, cp)
    activity_after = (ua.select(*USER_ACTION_COLUMNS).unionByName(activity["new"])
                      .join(activity["deleted"].select("id"), "id", "left_anti"))
    return SettledChanges(inserted, recovered, trashed, likes_after, activity["new"], activity["deleted"], activity_after)


def recount_touched(tables, likes_after: DataFrame, activity_after: DataFrame, changed: DataFrame,
                    cp=stage) -> dict[str, DataFrame]:
    """Tables with the like counters of changed pairs of post and member counted anew, and the counts."""
    posts = tables.posts
    aff_posts = affected_posts(changed, posts)
    post_counts = cp(recount_post_likes(likes_after, aff_posts))
    topic_counts = recount_topic_likes(posts, tables.topics, post_counts)
    actors, authors = affected_members(changed, posts)
    user_stats = cp(recount_user_stats(activity_after, tables.users, actors, authors))
    touched = actors.unionByName(authors).dropDuplicates()
    daily = recount_daily_likes(activity_after, tables.given_daily_likes, touched)
    topic_liked = refresh_topic_liked(changed, posts, likes_after)

    new_posts = (posts.join(post_counts.withColumnRenamed("like_count", "_n"),
                            posts["id"] == F.col("post_id"), "left")
                 .withColumn("like_count", F.coalesce(F.col("_n"), F.col("like_count")))
                 .drop("_n", "post_id"))
    new_topics = (tables.topics.join(topic_counts.withColumnRenamed("like_count", "_n"),
                                     tables.topics["id"] == F.col("topic_id"), "left")
                  .withColumn("like_count", F.coalesce(F.col("_n"), F.col("like_count")))
                  .drop("_n", "topic_id"))
    us = user_stats.select(F.col("user_id").alias("_uid"), F.col("likes_given").alias("_g"),
                           F.col("likes_received").alias("_r"))
    new_users = (tables.users.join(us, tables.users["id"] == F.col("_uid"), "left")
                 .withColumn("likes_given", F.when(F.col("_uid").isNotNull(), F.col("_g")).otherwise(F.col("likes_given")))
                 .withColumn("likes_received",
                             F.when(F.col("_uid").isNotNull(), F.col("_r")).otherwise(F.col("likes_received")))
                 .drop("_uid", "_g", "_r"))
    tl = topic_liked.select(F.col("topic_id").alias("_t"), F.col("user_id").alias("_u"), F.col("liked").alias("_l"))
    tu = tables.topic_users
    new_topic_users = (tu.join(tl, (tu["topic_id"] == F.col("_t")) & (tu["user_id"] == F.col("_u")), "left")
                       .withColumn("liked", F.coalesce(F.col("_l"), F.col("liked")))
                       .drop("_t", "_u", "_l"))
    return {"posts": new_posts, "topics": new_topics, "users": new_users, "given_daily_likes": daily,
            "topic_users": new_topic_users, "post_counts": post_counts, "topic_counts": topic_counts,
            "user_stats": user_stats, "topic_liked": topic_liked}


def sync_tables(tables, settings: ReactionSettings = DEFAULT_SETTINGS, as_of: datetime = SYNC_AS_OF,
                checkpoint=None, pairs: DataFrame | None = None) -> SyncResult:
    """Run the whole reconciliation in order, each step reading the previous step's tables.

    With ``pairs`` only the likes of these pairs of post and member are reconciled.

    ``tables`` is any object with the forum tables as attributes. ``checkpoint``
    (default :func:`emojitally.session.stage`) settles the like changes, the
    activity changes and the recounts, so later steps read small settled
    tables instead of deriving them again, and a lost executor does not
    replay earlier steps.
    """
    cp = checkpoint or stage
    settled = settle_changes(tables, settings, as_of, cp, pairs)
    likes_after, activity_after = settled.likes_after, settled.activity_after
    return SyncResult(
        post_actions=likes_after, user_actions=activity_after,
        inserted=settled.inserted, recovered=settled.recovered, trashed=settled.trashed,
        new_user_actions=settled.new_user_actions, deleted_user_actions=settled.deleted_user_actions,
        **recount_touched(tables, likes_after, activity_after, settled.pairs(), cp))


def totals_of(tables) -> DataFrame:
    return engagement_totals(tables.topic_users, tables.user_actions, tables.post_actions, tables.posts,
                             tables.topics, tables.users, tables.given_daily_likes, tables.reaction_users)


class _Synced:
    def __init__(self, result: SyncResult, reaction_users: DataFrame, reactions: DataFrame):
        self.__dict__.update(result.__dict__)
        self.reaction_users = reaction_users
        self.reactions = reactions


def synced_tables(tables, result: SyncResult):
    """An attribute view of the synced store, usable as input to another sync."""
    return _Synced(result, tables.reaction_users, tables.reactions)


def touched_members(result: SyncResult, posts: DataFrame) -> DataFrame:
    """Members whose days a sync rebuilds, with or without a users row."""
    actors, authors = affected_members(changed_pairs(result.inserted, result.recovered, result.trashed), posts)
    return actors.unionByName(authors).dropDuplicates()


def total_deltas(tables, result: SyncResult) -> DataFrame:
    """How much each engagement total moves under a sync, from the changed rows only.

    Every term reads a change set (inserted, trashed, new or deleted activity,
    recounted keys) and, at most, the stored rows of those keys through a
    join on the key; nothing rescans a whole table.
    """
    def one(metric: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(F.coalesce(expr, F.lit(0)).cast("bigint").alias("delta")).select(
            F.lit(metric).alias("metric"), "delta")

    tu = tables.topic_users.join(
        result.topic_liked.withColumnRenamed("liked", "_new"), ["topic_id", "user_id"], "inner")
    flip = F.col("_new").cast("int") - F.col("liked").cast("int")
    ua_new, ua_del = result.new_user_actions, result.deleted_user_actions
    posts = tables.posts.select(F.col("id").alias("post_id"), F.col("like_count").alias("_old")).join(
        result.post_counts, "post_id", "inner")
    topics = tables.topics.select(F.col("id").alias("topic_id"), F.col("like_count").alias("_old")).join(
        result.topic_counts, "topic_id", "inner")
    users = tables.users.select(F.col("id").alias("user_id"), F.col("likes_given").alias("_g"),
                                F.col("likes_received").alias("_r")).join(result.user_stats, "user_id", "inner")
    touched = touched_members(result, tables.posts)
    old_daily = tables.given_daily_likes.join(touched, "user_id", "left_semi")
    new_daily = result.given_daily_likes.join(touched, "user_id", "left_semi")
    parts = [
        one("topic_user_liked", tu, F.sum(flip)),
        one("user_actions_liked", ua_new, F.count(F.when(F.col("action_type") == "LIKE", 1)))
        .unionByName(one("user_actions_liked", ua_del, -F.count(F.when(F.col("action_type") == "LIKE", 1)))),
        one("user_actions_was_liked", ua_new, F.count(F.when(F.col("action_type") == "WAS_LIKED", 1)))
        .unionByName(one("user_actions_was_liked", ua_del,
                         -F.count(F.when(F.col("action_type") == "WAS_LIKED", 1)))),
        one("post_action_likes", result.inserted, F.count(F.lit(1))),
        one("post_like_count_total", posts, F.sum(F.col("like_count") - F.coalesce(F.col("_old"), F.lit(0)))),
        one("topic_like_count_total", topics, F.sum(F.col("like_count") - F.coalesce(F.col("_old"), F.lit(0)))),
        one("user_stat_likes_given_total", users,
            F.sum(F.coalesce(F.col("likes_given"), F.lit(0)) - F.coalesce(F.col("_g"), F.lit(0)))),
        one("user_stat_likes_received_total", users,
            F.sum(F.coalesce(F.col("likes_received"), F.lit(0)) - F.coalesce(F.col("_r"), F.lit(0)))),
        one("given_daily_like_total", new_daily, F.sum("likes_given"))
        .unionByName(one("given_daily_like_total", old_daily, -F.sum("likes_given"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("metric").agg(F.sum("delta").alias("delta"))


def sync_likes(tables, settings: ReactionSettings = DEFAULT_SETTINGS, as_of: datetime = SYNC_AS_OF,
               checkpoint=None) -> DataFrame:
    """Reconcile and report each engagement total before and after.

    The after value is the before value plus the sync's delta, which equals
    the totals of the synced tables without scanning them a second time.
    """
    return sync_report(tables, sync_tables(tables, settings, as_of, checkpoint))


def sync_report(tables, result: SyncResult) -> DataFrame:
    """The totals before and after a sync that has run."""
    before = totals_of(tables)
    after = (before.join(total_deltas(tables, result), "metric", "left")
             .select("metric", (F.col("value") + F.coalesce(F.col("delta"), F.lit(0))).alias("value")))
    return totals_diff(before, after)
