"""Counts per post, per day and per site.

Every aggregate here runs as a partial (map-side) aggregate followed by a
shuffle of the partial results, so a post that draws a large share of all
reactions is combined inside each task before it moves. Distinct counts
deduplicate on the ``(post_id, user_id)`` pair first, which spreads a hot post
over many partitions, and only then count per post.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emojitally.config import DEFAULT_SETTINGS, ReactionSettings
from emojitally.functions.columns import change_indicator, in_values, is_live_like, utc_date
from emojitally.operators.facts import live_likes, plain_likes, reaction_facts


def reaction_user_counts(reactions: DataFrame, reaction_users: DataFrame) -> DataFrame:
    """Recount each emoji row's users; a NULL count with no users stays NULL."""
    n = reaction_users.groupBy(F.col("reaction_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return (reactions.join(n, "id", "left")
            .select("id", "post_id", "reaction_value",
                    F.when(F.col("n").isNull() & F.col("reaction_users_count").isNull(), F.lit(None).cast("bigint"))
                    .otherwise(F.coalesce(F.col("n"), F.lit(0))).alias("reaction_users_count"),
                    F.col("reaction_users_count").alias("stored_count")))


def rank_within_post(df: DataFrame, count_col: str = "count", value_col: str = "reaction_value") -> DataFrame:
    """Rank a post's rows by count descending, then value ascending (byte order)."""
    w = Window.partitionBy("post_id").orderBy(F.col(count_col).desc(), F.col(value_col).asc())
    return df.withColumn("rank", F.row_number().over(w))


def post_reaction_summary(reactions: DataFrame, reaction_users: DataFrame, post_actions: DataFrame,
                          settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per post and emoji: stored counts, with plain likes added to the main reaction.

    Known emoji with a stored count are summed by value; each plain like (one
    not already represented by a counted emoji of the same member) adds one to
    M. Rows are ranked by count, then value. Rows without a post are left out.
    """
    v = F.col("reaction_value")
    stored = (reactions
              .filter(F.col("reaction_users_count").isNotNull() & v.isNotNull()
                      & ~in_values(v, settings.deleted_emoji))
              .select("post_id", "reaction_value", F.col("reaction_users_count").alias("n")))
    likes = (plain_likes(post_actions, reaction_users, reactions, "summary", settings)
             .select("post_id", F.lit(settings.main).alias("reaction_value"), F.lit(1).cast("bigint").alias("n")))
    summed = (stored.unionByName(likes).filter(F.col("post_id").isNotNull())
              .groupBy("post_id", "reaction_value").agg(F.sum("n").alias("count")))
    return rank_within_post(summed).select(
        "post_id", "reaction_value", F.lit("emoji").alias("type"), "count", "rank")


def reactor_pairs(posts: DataFrame | None, post_actions: DataFrame, reactions: DataFrame,
                  reaction_users: DataFrame) -> DataFrame:
    """``(post_id, user_id)`` of live likes and of reactions reached through the emoji row."""
    likes = live_likes(post_actions).select("post_id", "user_id")
    reacted = reaction_facts(reaction_users, reactions).select(F.col("reaction_post_id").alias("post_id"), "user_id")
    return likes.unionByName(reacted).filter(F.col("user_id").isNotNull() & F.col("post_id").isNotNull())


def post_reactor_count(posts: DataFrame, post_actions: DataFrame, reactions: DataFrame,
                       reaction_users: DataFrame) -> DataFrame:
    """Distinct members who liked or reacted to each post (0 for an untouched post)."""
    counts = (reactor_pairs(posts, post_actions, reactions, reaction_users)
              .dropDuplicates(["post_id", "user_id"])
              .groupBy("post_id").agg(F.count(F.lit(1)).alias("n")))
    return (posts.select(F.col("id").alias("post_id")).join(counts, "post_id", "left")
            .select("post_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("reaction_users_count")))


def approx_post_reactor_count(posts: DataFrame, post_actions: DataFrame, reactions: DataFrame,
                              reaction_users: DataFrame, log_buckets: int = 13) -> DataFrame:
    """Like ``post_reactor_count`` but with a HyperLogLog sketch per post, within about 1 percent.

    No shuffle on the pair: each task keeps one sketch per post and only sketches
    move, which matters when a few posts collect most reactions. The sketch of a
    quiet post lists its few members, so it is small and exact.
    """
    counts = (reactor_pairs(posts, post_actions, reactions, reaction_users).groupBy("post_id")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_buckets)).alias("n")))
    return (posts.select(F.col("id").alias("post_id")).join(counts, "post_id", "left")
            .select("post_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("reaction_users_count")))


def topic_post_view(posts: DataFrame, summary: DataFrame, reactor_count: DataFrame,
                    settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per post: ranked emoji summary as an array, reactor count, and only-main flag.

    The array holds at most one entry per distinct emoji value on the post, so
    ``collect_list`` is bounded by the emoji catalogue, not by the reactions.
    """
    nested = (summary.groupBy("post_id")
              .agg(F.array_sort(F.collect_list(F.struct("rank", "reaction_value", "count"))).alias("_s")))
    entries = F.transform(F.col("_s"), lambda s: F.struct(
        s["reaction_value"].alias("reaction_value"), s["count"].alias("count"), s["rank"].alias("rank")))
    out = (posts.select(F.col("id").alias("post_id"), "topic_id")
           .join(nested, "post_id", "left")
           .join(reactor_count, "post_id", "left")
           .withColumn("reactions", F.coalesce(entries, F.array().cast(
               "array<struct<reaction_value:string,count:bigint,rank:int>>"))))
    only_main = (F.size("reactions") == 1) & (F.col("reactions")[0]["reaction_value"] == settings.main)
    return out.select("topic_id", "post_id", "reactions",
                      F.coalesce(F.col("reaction_users_count"), F.lit(0)).cast("bigint").alias("reaction_users_count"),
                      F.coalesce(only_main, F.lit(False)).alias("only_main"))


def personal_topic_view(seen: DataFrame, view: DataFrame, own: DataFrame, used_main: DataFrame) -> DataFrame:
    """The topic view for each ``(user_id, post_id)`` of ``seen``, with the member's own reaction.

    ``view``, ``own`` and ``used_main`` are the results of `topic_post_view`,
    `viewer_reaction` and `viewer_used_main`. The shared part of the view is
    joined last, so its arrays never pass through the joins on the member.
    """
    pair = ["user_id", "post_id"]
    return (seen.join(own.select(*pair, F.col("reaction_value").alias("own_reaction"), "can_undo"), pair, "left")
            .join(used_main, pair, "left").withColumn("used_main", F.coalesce("used_main", F.lit(False)))
            .join(view, "post_id")
            .select("user_id", "topic_id", "post_id", "reactions", "reaction_users_count", "only_main", "own_reaction",
                    "can_undo", "used_main"))


def _daily_counts(reactions: DataFrame, reaction_users: DataFrame, post_actions: DataFrame,
                  start: date, end: date, settings: ReactionSettings) -> DataFrame:
    """Long rows ``(day, reaction_value, count)`` before zero-filling.

    Emoji rows with a stored count contribute one per reaction user on the day
    the member reacted; plain likes (rule ``valid``) and main-reaction rows
    both count under M.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    # The same range as UTC instants, so the bound reaches the Parquet scan.
    lo = datetime(start.year, start.month, start.day, tzinfo=timezone.utc)
    hi = datetime(end.year, end.month, end.day, tzinfo=timezone.utc) + timedelta(days=1)
    in_range = (F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi))
    facts = reaction_facts(reaction_users.filter(in_range), reactions).filter(
        F.col("reaction_users_count").isNotNull())
    reacted = (facts.withColumn("day", utc_date("created_at"))
               .filter((F.col("day") >= s) & (F.col("day") <= e))
               .select("day", "reaction_value"))
    liked = (plain_likes(post_actions.filter(in_range), reaction_users, reactions, "valid", settings)
             .withColumn("day", utc_date("created_at"))
             .filter((F.col("day") >= s) & (F.col("day") <= e))
             .select("day", F.lit(settings.main).alias("reaction_value")))
    return reacted.unionByName(liked).groupBy("day", "reaction_value").agg(F.count(F.lit(1)).alias("count"))


def daily_reaction_report_long(reactions: DataFrame, reaction_users: DataFrame, post_actions: DataFrame,
                               start: date = date(2023, 1, 1), end: date = date(2024, 12, 31),
                               settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per day and reaction value with a non-zero count, retired values included."""
    if start > end:
        raise ValueError("report start must not be after its end")
    return _daily_counts(reactions, reaction_users, post_actions, start, end, settings).filter(F.col("count") > 0)


def daily_reaction_report(reactions: DataFrame, reaction_users: DataFrame, post_actions: DataFrame,
                          start: date = date(2023, 1, 1), end: date = date(2024, 12, 31),
                          settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Wide report: every day in range, ``like_count`` then one ``<emoji>_count`` per enabled emoji.

    Empty days appear with zeros; the day spine is a ``sequence`` of dates, not a
    table scan. The pivot names its values so that it needs no extra pass.
    """
    if start > end:
        raise ValueError("report start must not be after its end")
    others = [v for v in settings.enabled_reactions if v != settings.main]
    long = _daily_counts(reactions, reaction_users, post_actions, start, end, settings)
    long = long.filter(in_values("reaction_value", [settings.main] + others))
    wide = long.groupBy("day").pivot("reaction_value", [settings.main] + others).agg(F.sum("count"))
    spark = reactions.sparkSession
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    out = spine.join(wide, "day", "left")
    cols = [F.coalesce(F.col(f"`{settings.main}`"), F.lit(0)).cast("bigint").alias("like_count")]
    cols += [F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias(f"{v}_count") for v in others]
    return out.select("day", *cols)


# ---------------------------------------------------------------- site totals

ENGAGEMENT_METRICS = (
    "topic_user_liked", "user_actions_liked", "user_actions_was_liked", "post_action_likes",
    "post_like_count_total", "topic_like_count_total", "user_stat_likes_given_total",
    "user_stat_likes_received_total", "given_daily_like_total", "reactions_total",
)


def engagement_totals(topic_users: DataFrame, user_actions: DataFrame, post_actions: DataFrame,
                      posts: DataFrame, topics: DataFrame, users: DataFrame,
                      given_daily_likes: DataFrame, reaction_users: DataFrame,
                      user_badges: DataFrame | None = None) -> DataFrame:
    """The ten headline like totals, one row per metric, and ``badge_count`` if badges are given.

    Each table is scanned once by one global aggregate (partial per task, then
    one tiny merge) computing all of its totals; the results are unpivoted
    into a long table.
    """
    def totals(df: DataFrame, **exprs) -> DataFrame:
        # One aggregate per table, however many totals it feeds, then unpivoted.
        cols = [F.coalesce(e, F.lit(0)).cast("bigint").alias(m) for m, e in exprs.items()]
        return df.agg(*cols).unpivot([], list(exprs), "metric", "value")

    parts = [
        totals(topic_users, topic_user_liked=F.count(F.when(F.col("liked"), 1))),
        totals(user_actions,
               user_actions_liked=F.count(F.when(F.col("action_type") == "LIKE", 1)),
               user_actions_was_liked=F.count(F.when(F.col("action_type") == "WAS_LIKED", 1))),
        totals(post_actions, post_action_likes=F.count(F.when(F.col("post_action_type_id") == 2, 1))),
        totals(posts, post_like_count_total=F.sum("like_count")),
        totals(topics, topic_like_count_total=F.sum("like_count")),
        totals(users, user_stat_likes_given_total=F.sum("likes_given"),
               user_stat_likes_received_total=F.sum("likes_received")),
        totals(given_daily_likes, given_daily_like_total=F.sum("likes_given")),
        totals(reaction_users, reactions_total=F.count(F.lit(1))),
    ]
    if user_badges is not None:
        parts.append(totals(user_badges, badge_count=F.count(F.lit(1))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def totals_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Before/after values per metric with a signed delta and a change indicator."""
    b = before.select("metric", F.col("value").alias("before"))
    a = after.select("metric", F.col("value").alias("after"))
    delta = F.col("after") - F.col("before")
    return (b.join(a, "metric", "full_outer")
            .select("metric", "before", "after", delta.alias("delta"), change_indicator(delta).alias("indicator")))


def reaction_breakdown(reactions: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stored reaction count per enabled emoji across the site; 0 when unused."""
    enabled = reactions.sparkSession.createDataFrame(
        [(v,) for v in settings.enabled_reactions], "reaction_value string")
    sums = (reactions.filter(in_values("reaction_value", settings.enabled_reactions))
            .groupBy("reaction_value").agg(F.sum("reaction_users_count").alias("total")))
    return (enabled.join(F.broadcast(sums), "reaction_value", "left")
            .select("reaction_value", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")))


def migration_report(totals: DataFrame, breakdown: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Totals with change indicators against a previous snapshot, plus the emoji breakdown."""
    if previous is None:
        previous = totals.select("metric", F.lit(0).cast("bigint").alias("value"))
    diff = totals_diff(previous, totals)
    t = diff.select(F.lit("total").alias("kind"), F.col("metric").alias("name"),
                    F.col("after").alias("value"), F.col("before").alias("previous"), "indicator")
    b = breakdown.select(F.lit("breakdown").alias("kind"), F.col("reaction_value").alias("name"),
                         F.col("total").alias("value"), F.lit(None).cast("bigint").alias("previous"),
                         F.lit(None).cast("string").alias("indicator"))
    return t.unionByName(b)


# ---------------------------------------------------------------- drift checks

def counter_drift(posts: DataFrame, topics: DataFrame, users: DataFrame, reactions: DataFrame,
                  reaction_users: DataFrame, post_actions: DataFrame, user_actions: DataFrame) -> DataFrame:
    """Every stored counter that disagrees with a recount from the underlying rows."""
    def drift(name: str, base: DataFrame, stored: str, counts: DataFrame, null_zero_ok: bool = False) -> DataFrame:
        j = (base.select("id", F.col(stored).alias("stored")).join(counts, "id", "left")
             .withColumn("actual", F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")))
        differs = F.col("stored").isNull() | (F.col("stored") != F.col("actual"))
        if null_zero_ok:
            differs = (F.col("stored").isNull() & (F.col("actual") != 0)) | (F.col("stored") != F.col("actual"))
        return j.filter(differs).select(F.lit(name).alias("counter"), "id", "stored", "actual")

    post_likes = (live_likes(post_actions).groupBy(F.col("post_id").alias("id"))
                  .agg(F.count(F.lit(1)).alias("actual")))
    topic_sums = (posts.groupBy(F.col("topic_id").alias("id"))
                  .agg(F.sum(F.coalesce(F.col("like_count"), F.lit(0))).alias("actual")))
    given = (user_actions.filter(F.col("action_type") == "LIKE").groupBy(F.col("user_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("actual")))
    received = (user_actions.filter(F.col("action_type") == "WAS_LIKED").groupBy(F.col("user_id").alias("id"))
                .agg(F.count(F.lit(1)).alias("actual")))
    ru_counts = reaction_users.groupBy(F.col("reaction_id").alias("id")).agg(F.count(F.lit(1)).alias("actual"))
    return (drift("post_like_count", posts, "like_count", post_likes)
            .unionByName(drift("topic_like_count", topics, "like_count", topic_sums))
            .unionByName(drift("user_likes_given", users, "likes_given", given))
            .unionByName(drift("user_likes_received", users, "likes_received", received))
            .unionByName(drift("reaction_users_count", reactions, "reaction_users_count", ru_counts,
                               null_zero_ok=True)))


__all__ = [
    "reaction_user_counts", "post_reaction_summary", "post_reactor_count", "approx_post_reactor_count",
    "topic_post_view", "daily_reaction_report", "daily_reaction_report_long", "engagement_totals",
    "totals_diff", "reaction_breakdown", "migration_report", "counter_drift", "rank_within_post",
    "ENGAGEMENT_METRICS", "is_live_like",
]
