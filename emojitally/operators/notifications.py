"""Reaction notifications for post authors, computed from the replayed click log.

The pipeline is: candidates (who should hear about which change) → throttling
by each author's frequency setting → collapsing close notifications on one
post → consolidating one actor's many notifications into a single row →
rebuilding after a reaction is withdrawn. Delivery is out of scope; these
operators compute the notification table.

Collapsing is a sessionisation (a new notification starts after a 24 hour
gap) and runs as window functions over time chunks. Throttling follows a chain
of successors. Consolidation depends on the rows merged so far; it runs as a
fold over data that Spark has partitioned by recipient and actor and sorted, and
keeps only what lies inside its window.
"""

from __future__ import annotations

from collections import deque
from datetime import datetime, timedelta
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emojitally.config import REACTION_NOTIFICATION_TYPE
from emojitally.functions.columns import micros_between, utc_day_start
from emojitally.functions.workers import ship_package_by_value
from emojitally.session import stage

ship_package_by_value()

HEART_ICON = "heart"
DAY_US = 24 * 3600 * 1_000_000
CANDIDATE_COLUMNS = ("event_id", "recipient_id", "actor_id", "post_id", "ts", "display_username", "display_name",
                     "reaction_icon")


def notification_candidates(replayed: DataFrame, posts: DataFrame, users: DataFrame,
                            topic_users: DataFrame) -> DataFrame:
    """One candidate for the post's author per click that added or switched a choice.

    Dropped when the author's frequency is 'never', when they muted the actor,
    or when they muted the topic. The icon is set only for the literal 'heart'.
    """
    adds = replayed.filter(F.col("outcome").isin("added", "switched") & F.col("new_value").isNotNull())
    p = posts.select(F.col("id").alias("post_id"), "topic_id", F.col("user_id").alias("recipient_id"))
    recipients = users.select(F.col("id").alias("recipient_id"), F.col("like_notification_frequency").alias("_freq"),
                              F.col("muted_user_ids").alias("_muted"))
    muted_topics = (topic_users.filter(F.col("notification_level") == "muted")
                    .select("topic_id", F.col("user_id").alias("recipient_id")).dropDuplicates())
    actors = users.select(F.col("id").alias("actor_id"), F.col("username").alias("display_username"),
                          F.col("name").alias("display_name"))
    j = (adds.select("event_id", F.col("user_id").alias("actor_id"), "post_id", "ts", "new_value")
         .join(p, "post_id", "inner").filter(F.col("recipient_id").isNotNull())
         .join(recipients, "recipient_id", "left")
         .filter(~F.coalesce(F.col("_freq") == "never", F.lit(False))
                 & ~F.coalesce(F.array_contains(F.col("_muted"), F.col("actor_id")), F.lit(False)))
         .join(muted_topics, ["topic_id", "recipient_id"], "left_anti")
         .join(actors, "actor_id", "left"))
    return j.select("event_id", "recipient_id", "actor_id", "post_id", "ts", "display_username", "display_name",
                    F.when(F.col("new_value") == HEART_ICON, F.lit(HEART_ICON)).alias("reaction_icon"))


COLLAPSED_COLUMNS = ("event_id", "recipient_id", "post_id", "ts", "display_username", "display_name", "username2",
                     "name2", "count", "reaction_icon")


def _with_frequency(candidates: DataFrame, users: DataFrame) -> DataFrame:
    f = users.select(F.col("id").alias("_rid"), F.col("like_notification_frequency").alias("frequency"))
    return candidates.join(f, candidates["recipient_id"] == F.col("_rid"), "left").drop("_rid")


def _successors(rows: DataFrame, group: list[str], chunk_us: int) -> DataFrame:
    """``event_id`` and ``next_id``: for each row, the first row of its group at least a day later, if there is one.

    An as-of lookup split by time chunk: a row's target time ``ts + 1 day``
    falls in one chunk, where the first row at or after it is found with a
    running window over that chunk only; when the chunk has none, the answer
    is the first row of the next chunk that has rows. No window spans the rows
    of a whole group.
    """
    no_id = F.lit(None).cast("long")
    queries = rows.select(*group, F.col("event_id").alias("q_id"), (F.col("ts_us") + DAY_US).alias("key"),
                          F.lit(0).alias("kind"), no_id.alias("t_id"))
    targets = rows.select(*group, no_id.alias("q_id"), F.col("ts_us").alias("key"), F.lit(1).alias("kind"),
                          F.col("event_id").alias("t_id"))
    both = queries.unionByName(targets).withColumn("chunk", F.floor(F.col("key") / F.lit(chunk_us)))
    inside = (Window.partitionBy(*group, "chunk").orderBy("key", "kind", "t_id")
              .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    found = both.withColumn("here", F.first("t_id", ignorenulls=True).over(inside)).filter("kind = 0")
    later = Window.partitionBy(*group).orderBy("chunk").rowsBetween(1, Window.unboundedFollowing)
    after = (both.groupBy(*group, "chunk")
             .agg(F.min(F.when(F.col("kind") == 1, F.struct("key", "t_id")))["t_id"].alias("first_id"))
             .select(*group, "chunk", F.first("first_id", ignorenulls=True).over(later).alias("after")))
    return (found.join(after, [*group, "chunk"])
            .select(F.col("q_id").alias("event_id"), F.coalesce("here", "after").alias("next_id"))
            .filter("next_id is not null"))


def _follow_chains(starts: DataFrame, jump: DataFrame, length: int, settle) -> DataFrame:
    """Event ids on the chains that begin at ``starts`` and follow ``next_id`` for up to ``length`` rows.

    Pointer doubling, two doublings a round: when the first n rows of a chain are
    marked and the jump table leads n rows ahead, one round marks 4 n rows. All
    joins are on event id, so no key is hot.
    """
    def follow(rows: DataFrame, jumps: DataFrame) -> DataFrame:
        return rows.unionByName(rows.join(jumps, "event_id").select(F.col("next_id").alias("event_id")))

    def twice(jumps: DataFrame) -> DataFrame:
        after = jumps.toDF("next_id", "after_id")
        return jumps.join(after, "next_id").select("event_id", F.col("after_id").alias("next_id"))

    marked, reached = starts, 1
    while reached < length:
        double = twice(jump)
        marked = settle(follow(follow(marked, jump), double).distinct())
        reached *= 4
        if reached < length:
            jump = settle(twice(double))
    return marked


def _kept_daily(daily: DataFrame, chunk_us: int, settle) -> DataFrame:
    """Event ids that stay when a notification must come a day or more after the last one kept for its post."""
    group = ["recipient_id", "post_id"]
    rows = daily.select("event_id", *group, "ts_us", F.floor(F.col("ts_us") / F.lit(DAY_US)).alias("day"))
    order = Window.partitionBy(*group).orderBy("day")
    days = rows.groupBy(*group, "day").agg(F.min(F.struct("ts_us", "event_id")).alias("first"),
                                           F.max("ts_us").alias("high"))
    apart = F.col("first.ts_us") - F.lag("high").over(order) >= DAY_US
    days = (days.withColumn("starts", F.coalesce(apart, F.lit(True)))
            .withColumn("stretch", F.sum(F.col("starts").cast("int")).over(order)))
    whole = Window.partitionBy(*group, "stretch")
    days = settle(days.select(*group, "day", "starts", F.col("first.event_id").alias("event_id"),
                              (F.max("high").over(whole) - F.min("first.ts_us").over(whole)).alias("span")))
    starts = days.filter("starts").select("event_id")
    longest = days.agg(F.max("span")).first()[0]
    if longest is None or longest < DAY_US:
        return starts
    still_open = rows.join(days.filter(F.col("span") >= DAY_US).select(*group, "day"), [*group, "day"], "left_semi")
    jump = settle(_successors(still_open, group, chunk_us))
    return _follow_chains(starts, jump, longest // DAY_US + 1, settle)


def throttle_notifications(candidates: DataFrame, users: DataFrame, chunk: timedelta = timedelta(hours=1),
                           checkpoint=None) -> DataFrame:
    """Apply each author's frequency: 'first_time_and_daily' keeps one per day per post.

    Which rows stay depends on the one kept before, except after a quiet day: the
    first row after it always stays. One summary row per post and day finds these
    starts. Only stretches that last a day or longer need more: there each row
    finds its successor, the first row a day later, by an as-of lookup in time
    chunks, and the kept rows are the chains that begin at the starts, found by
    pointer doubling. So no task ever holds a whole group, however many
    reactions one post draws.
    """
    settle = checkpoint or stage
    tagged = settle(_with_frequency(candidates, users).withColumn("ts_us", F.unix_micros("ts")))
    is_daily = F.coalesce(F.col("frequency") == "first_time_and_daily", F.lit(False))
    daily = tagged.filter(is_daily)
    kept = _kept_daily(daily, max(1, int(chunk.total_seconds() * 1_000_000)), settle)
    return (tagged.filter(~is_daily).unionByName(daily.join(kept, "event_id", "left_semi"))
            .select(*CANDIDATE_COLUMNS))


def collapse_by_post(throttled: DataFrame, users: DataFrame, chunk: timedelta = timedelta(hours=1)) -> DataFrame:
    """For 'always' authors, notifications on one post less than a day apart collapse into one.

    Each candidate replaces the current notification when it comes less than
    24 hours after it (the current notification carries the time of the
    candidate that last replaced it), so a new notification starts exactly at
    a gap of 24 hours or more: a sessionisation.

    A post can draw a large share of all reactions, so its group is not
    sessionised in one task. Rows are cut into time chunks of ``chunk``;
    each chunk is sessionised on its own, a small per-chunk summary (first
    and last time, last actor, rows since the last session start) is carried
    across chunks with a prefix scan, and joined back to finish the rows.
    """
    tagged = stage(_with_frequency(throttled, users))
    always = tagged.filter(F.col("frequency") == "always").drop("frequency")
    others = tagged.filter(~F.coalesce(F.col("frequency") == "always", F.lit(False)))
    group = ["recipient_id", "post_id"]
    chunk_us = max(1, int(chunk.total_seconds() * 1_000_000))
    rows = always.withColumn("_chunk", F.floor(F.unix_micros("ts") / F.lit(chunk_us)))
    w = Window.partitionBy(*group, "_chunk").orderBy("ts", "event_id")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = rows.select(
        "*", F.row_number().over(w).alias("_i"),
        (micros_between(F.col("ts"), F.lag("ts").over(w)) >= DAY_US).alias("_inner_start"),
        (micros_between(F.lead("ts").over(w), F.col("ts")) >= DAY_US).alias("_inner_last"),
        F.lag("display_username").over(w).alias("_pu"), F.lag("display_name").over(w).alias("_pn"))
    a = a.withColumn("_s", F.max(F.when(F.col("_inner_start"), F.col("_i"))).over(upto))

    summary = (a.groupBy(*group, "_chunk")
               .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first_ts"),
                    F.max_by(F.struct(F.col("ts").alias("ts"), F.col("display_username").alias("u"),
                                      F.col("display_name").alias("n")), F.struct("ts", "event_id")).alias("_last"),
                    F.max(F.when(F.col("_inner_start"), F.col("_i"))).alias("_last_start")))
    cw = Window.partitionBy(*group).orderBy("_chunk")
    before = cw.rowsBetween(Window.unboundedPreceding, -1)
    c1 = summary.select(
        "*", F.lag("_last").over(cw).alias("_prev"), F.lead("_first_ts").over(cw).alias("_next_first"),
        F.sum("_n").over(cw.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"))
    c1 = (c1.withColumn("_head_start", F.col("_prev").isNull()
                        | (micros_between(F.col("_first_ts"), F.col("_prev.ts")) >= DAY_US))
          .withColumn("_tail_last", F.col("_next_first").isNull()
                      | (micros_between(F.col("_next_first"), F.col("_last.ts")) >= DAY_US)))
    resets = F.col("_head_start") | F.col("_last_start").isNotNull()
    tail = F.col("_n") - F.coalesce(F.col("_last_start"), F.lit(1)) + 1
    c2 = c1.withColumn("_base", F.when(resets, tail - F.col("_cum")))
    c3 = c2.withColumn("_carry_in", F.coalesce(F.last("_base", ignorenulls=True).over(before), F.lit(0))
                       + F.col("_cum") - F.col("_n"))
    carried = c3.select(*group, "_chunk", "_n", "_head_start", "_tail_last", "_carry_in",
                        F.col("_prev.u").alias("_prev_u"), F.col("_prev.n").alias("_prev_n"))

    j = a.join(carried, [*group, "_chunk"], "inner")
    start_pos = F.coalesce(F.col("_s"), F.when(F.col("_head_start"), F.lit(1)))
    count = F.when(start_pos.isNotNull(), F.col("_i") - start_pos + 1).otherwise(F.col("_carry_in") + F.col("_i"))
    is_last = F.coalesce(F.col("_inner_last"), F.lit(False)) | ((F.col("_i") == F.col("_n")) & F.col("_tail_last"))
    prev_u = F.when(F.col("_i") > 1, F.col("_pu")).otherwise(F.col("_prev_u"))
    prev_n = F.when(F.col("_i") > 1, F.col("_pn")).otherwise(F.col("_prev_n"))
    collapsed = (j.filter(is_last)
                 .withColumn("count", count.cast("bigint"))
                 .withColumn("username2", F.when(F.col("count") > 1, prev_u))
                 .withColumn("name2", F.when(F.col("count") > 1, prev_n)))
    single = others.select(*CANDIDATE_COLUMNS).withColumns({
        "username2": F.lit(None).cast("string"), "name2": F.lit(None).cast("string"),
        "count": F.lit(1).cast("bigint")})
    return collapsed.select(*COLLAPSED_COLUMNS).unionByName(single.select(*COLLAPSED_COLUMNS))


CONSOLIDATED_SCHEMA = ("event_id long, recipient_id long, username string, post_id long, ts timestamp, "
                       "count long, consolidated boolean, reaction_icon string, replaced_ids array<long>")
_CONSOLIDATED_NAMES = [c.split()[0] for c in CONSOLIDATED_SCHEMA.split(", ")]


def _fold_actor(rows, threshold: int, window_us: int):
    """Follow one actor's notifications to one recipient in order of time and yield those that are new or changed.

    ``rows`` have ``ts_us``, ``stored_id`` (None for new ones), ``count`` and ``consolidated`` beside the output's fields.
    """
    singles: deque = deque()  # single notifications still inside the window
    merged = None             # the consolidated one that takes up later ones
    for row in rows:
        if merged is not None and merged["ts_us"] <= row["ts_us"] - window_us:
            yield merged
            merged = None
        while singles and singles[0]["ts_us"] <= row["ts_us"] - window_us:
            yield singles.popleft()
        if row["consolidated"]:
            if merged is not None:
                yield merged
            merged = row
        elif row["stored_id"] is not None:
            singles.append(row)
        elif merged is not None:
            merged["count"] += 1
            merged["changed"] = True
            if merged["reaction_icon"] != row["reaction_icon"]:
                merged["reaction_icon"] = None
        else:
            singles.append(row)
            if len(singles) > threshold:
                icons = {single["reaction_icon"] for single in singles}
                stored = [single["stored_id"] for single in singles if single["stored_id"] is not None]
                merged = {**row, "post_id": None, "count": len(singles), "consolidated": True, "replaced_ids": stored,
                          "reaction_icon": icons.pop() if len(icons) == 1 else None}
                singles.clear()
    yield from singles
    if merged is not None:
        yield merged


def _consolidation_fold(threshold: int, window_us: int):
    def records(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                record = row._asdict()
                stored = None if pd.isna(row.stored_id) else int(row.stored_id)
                yield {**record, "stored_id": stored, "changed": stored is None,
                       "replaced_ids": [stored] if stored is not None else []}

    def fold(batches):
        out = []
        for _, rows in groupby(records(batches), key=lambda r: (r["recipient_id"], r["username"], r["stretch"])):
            for record in _fold_actor(rows, threshold, window_us):
                if record["changed"]:
                    out.append({name: record[name] for name in _CONSOLIDATED_NAMES})
                if len(out) >= 1000:
                    yield pd.DataFrame(out, columns=_CONSOLIDATED_NAMES)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=_CONSOLIDATED_NAMES)

    return fold


def with_stretches(rows: DataFrame, keys: list[str], window_us: int) -> DataFrame:
    """Number the ``stretch`` of each row: a new one begins where two rows of a key lie ``window_us`` or more apart.

    A gap that long always crosses the border of a time slot as long as the window. So
    one summary row per slot is enough to find all gaps, and no task sorts all rows of a key.
    """
    rows = rows.withColumn("slot", F.floor(F.col("ts_us") / F.lit(window_us)))
    slots = rows.groupBy(*keys, "slot").agg(F.min("ts_us").alias("low"), F.max("ts_us").alias("high"))
    order = Window.partitionBy(*keys).orderBy("slot")
    apart = (F.col("low") - F.lag("high").over(order) >= window_us).cast("int")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (slots.withColumn("apart", apart).withColumn("stretch", F.coalesce(F.sum("apart").over(upto), F.lit(0)))
                .select(*(F.col(key).alias(f"of_{key}") for key in keys), F.col("slot").alias("of_slot"), "stretch"))
    same = F.col("slot") == F.col("of_slot")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"of_{key}"))
    return rows.join(numbered, same).drop("slot", "of_slot", *(f"of_{key}" for key in keys))


def stored_single_notifications(notifications: DataFrame) -> DataFrame:
    """Reaction notifications already sent that name one actor, consolidated ones included."""
    data = F.try_parse_json("data")

    def get(name: str, kind: str = "string"):
        return F.try_variant_get(data, f"$.{name}", kind)

    consolidated = F.coalesce(get("consolidated", "boolean"), F.lit(False))
    return (notifications.filter(F.col("notification_type") == REACTION_NOTIFICATION_TYPE)
            .select(F.lit(-1).cast("long").alias("event_id"), F.col("user_id").alias("recipient_id"),
                    F.coalesce(get("display_username"), get("username")).alias("username"),
                    F.lit(None).cast("long").alias("post_id"), F.col("created_at").alias("ts"),
                    F.when(consolidated, F.coalesce(get("count", "long"), F.lit(1))).otherwise(F.lit(1)).alias("count"),
                    consolidated.alias("consolidated"), get("reaction_icon").alias("reaction_icon"),
                    F.col("id").alias("stored_id"), get("username2").alias("username2"))
            .filter("username is not null and username2 is null").drop("username2"))


def consolidate_by_actor(collapsed: DataFrame, threshold: int = 3, window: timedelta = timedelta(minutes=120),
                         notifications: DataFrame | None = None) -> DataFrame:
    """Merge one actor's many single notifications to a recipient within a window.

    Only rows naming a single actor (no ``username2``) take part. When more
    than ``threshold`` of them fall inside the window trailing a new one, they
    become one consolidated row without a post, dated when it was made; later
    ones inside the window add to it. Its icon survives only if all agree.
    Rows naming two actors pass through unchanged.

    ``notifications`` already sent count too: single ones towards the threshold,
    consolidated ones take up new ones. A row that takes the place of stored ones lists
    them in ``replaced_ids``; stored ones that stay as they are give no row.

    No state outlives a gap as long as the window, so each pair of members is cut
    at such gaps and its pieces are folded in tasks of their own.
    """
    window_us = int(window.total_seconds() * 1_000_000)
    collapsed = stage(collapsed)
    singles = (collapsed.filter(F.col("username2").isNull())
               .select("event_id", "recipient_id", F.col("display_username").alias("username"), "post_id", "ts",
                       F.lit(1).cast("long").alias("count"), F.lit(False).alias("consolidated"), "reaction_icon",
                       F.lit(None).cast("long").alias("stored_id")))
    if notifications is not None:
        singles = singles.unionByName(stored_single_notifications(notifications))
    keys = ["recipient_id", "username"]
    cut = (with_stretches(singles.withColumn("ts_us", F.unix_micros("ts")), keys, window_us)
           .repartition(*keys, "stretch").sortWithinPartitions(*keys, "stretch", "ts_us", "event_id", "stored_id"))
    folded = cut.mapInPandas(_consolidation_fold(threshold, window_us), CONSOLIDATED_SCHEMA)
    doubles = (collapsed.filter(F.col("username2").isNotNull())
               .select("event_id", "recipient_id", F.col("display_username").alias("username"), "post_id", "ts",
                       "count", F.lit(False).alias("consolidated"), "reaction_icon",
                       F.array().cast("array<long>").alias("replaced_ids")))
    return folded.unionByName(doubles)


def rebuild_after_removal(replayed: DataFrame, notifications: DataFrame, reactions: DataFrame,
                          reaction_users: DataFrame, users: DataFrame, posts: DataFrame,
                          topics: DataFrame | None = None) -> DataFrame:
    """Replace an author's notifications on a post after a member withdrew a reaction.

    For each post's latest withdrawal, the stored reactions of other members
    on that post whose emoji row was made within the day before it are
    summarised: their number, the two newest members, the heart icon when all
    are hearts, and 'read' only if every replaced notification was read.
    ``replaced_ids`` lists the stored notifications that the row takes the place
    of. A post with nothing left has ``count`` 0: they go without replacement.
    Nothing changes where the member still has another stored reaction on the post.
    """
    removals = (replayed.filter(F.col("outcome").isin("removed", "cleared"))
                .groupBy("post_id").agg(F.max_by(F.struct("ts", F.col("user_id").alias("actor_id")),
                                                 F.struct("ts", "event_id")).alias("rm"))
                .select("post_id", F.col("rm.ts").alias("removed_at"), F.col("rm.actor_id").alias("actor_id")))
    p = posts.select(F.col("id").alias("post_id"), "topic_id", "post_number", F.col("user_id").alias("recipient_id"))
    targets = (removals.join(p, "post_id", "inner").filter(F.col("recipient_id").isNotNull())
               .join(reaction_users.select("post_id", F.col("user_id").alias("actor_id")), ["post_id", "actor_id"],
                     "left_anti"))
    r = reactions.select(F.col("id").alias("r_id"), F.col("post_id").alias("r_post_id"), "reaction_value",
                         F.col("created_at").alias("r_created_at"))
    u = users.select(F.col("id").alias("user_id"), "username", "name")
    remaining = (reaction_users.select(F.col("id").alias("ru_id"), "reaction_id", "user_id")
                 .join(r, F.col("reaction_id") == F.col("r_id"), "inner")
                 .join(targets, F.col("r_post_id") == F.col("post_id"), "inner")
                 .filter((F.col("user_id") != F.col("actor_id"))
                         & (F.col("r_created_at") > F.col("removed_at") - F.expr("INTERVAL 1 DAY"))
                         & (F.col("r_created_at") <= F.col("removed_at")))
                 .join(u, "user_id", "left"))
    w = Window.partitionBy("post_id").orderBy(F.col("r_created_at").desc(), F.col("ru_id").desc())
    newest = (remaining.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= 2)
              .groupBy("post_id").agg(
                  F.max(F.when(F.col("_n") == 1, F.col("username"))).alias("username"),
                  F.max(F.when(F.col("_n") == 1, F.col("name"))).alias("name"),
                  F.max(F.when(F.col("_n") == 2, F.col("username"))).alias("username2"),
                  F.max(F.when(F.col("_n") == 2, F.col("name"))).alias("name2")))
    stats = remaining.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("count"), F.bool_and(F.col("reaction_value") == HEART_ICON).alias("_all_heart"))
    old = (notifications.filter(F.col("notification_type") == REACTION_NOTIFICATION_TYPE)
           .select("id", F.col("user_id").alias("recipient_id"), "topic_id", "post_number", "read")
           .groupBy("recipient_id", "topic_id", "post_number")
           .agg(F.bool_and("read").alias("_read"), F.sort_array(F.collect_list("id")).alias("replaced_ids")))
    t = (topics.select(F.col("id").alias("topic_id"), F.col("title").alias("topic_title"))
         if topics is not None else None)
    out = (targets.join(stats, "post_id", "left").withColumn("count", F.coalesce("count", F.lit(0)))
           .join(newest, "post_id", "left")
           .join(old, ["recipient_id", "topic_id", "post_number"], "left"))
    if t is not None:
        out = out.join(t, "topic_id", "left")
    else:
        out = out.withColumn("topic_title", F.lit(None).cast("string"))
    icon = F.when(F.col("_all_heart"), F.lit(HEART_ICON))
    data = F.to_json(F.struct(
        F.col("topic_title"), F.col("count"), F.col("username"), F.col("username").alias("display_username"),
        F.col("name").alias("display_name"), F.col("username2"), F.col("name2"), icon.alias("reaction_icon")))
    return out.select("recipient_id", "post_id", "topic_id", "post_number", "count", "username", "name",
                      "username2", "name2", icon.alias("reaction_icon"),
                      F.coalesce(F.col("_read"), F.lit(True)).alias("read"),
                      F.col("removed_at").alias("created_at"), data.alias("data"),
                      F.coalesce("replaced_ids", F.array().cast("array<long>")).alias("replaced_ids"))


def notification_digest(notifications: DataFrame) -> DataFrame:
    """Parse reaction notification payloads and render label, description and icon.

    ``try_parse_json`` yields NULL for a truncated payload, which becomes the
    'invalid' shape instead of failing the job.
    """
    v = F.try_parse_json(F.col("data"))

    def get(path: str, typ: str = "string"):
        return F.try_variant_get(v, f"$.{path}", typ)

    rows = notifications.filter(F.col("notification_type") == REACTION_NOTIFICATION_TYPE).select(
        "id", "user_id", v.isNull().alias("_invalid"),
        F.coalesce(get("display_username"), get("username")).alias("_u"),
        get("username2").alias("_u2"), get("count", "bigint").alias("_c"),
        get("topic_title").alias("_title"), get("reaction_icon").alias("_icon"))
    has2 = F.col("_u2").isNotNull()
    n = F.col("_c") - 1
    multi = has2 & (F.col("_c") > 2)
    double = has2 & (F.col("_c") == 2)
    shape = F.when(F.col("_invalid"), "invalid").when(multi, "multi").when(double, "double").otherwise("single")
    label = (F.when(multi, F.concat(F.col("_u"), F.lit(" and "), n.cast("string"),
                                    F.when(n == 1, F.lit(" other")).otherwise(F.lit(" others"))))
             .when(double, F.concat(F.col("_u"), F.lit(", "), F.col("_u2")))
             .otherwise(F.col("_u")))
    description = F.when(
        (F.col("_c") > 1) & ~has2,
        F.concat(F.lit("reacted to "), F.col("_c").cast("string"),
                 F.when(F.col("_c") == 1, F.lit(" of your post")).otherwise(F.lit(" of your posts")))
    ).otherwise(F.col("_title"))
    icon = F.coalesce(F.col("_icon"), F.lit("notification.reaction"))
    invalid = F.col("_invalid")
    return rows.select("id", "user_id", shape.alias("shape"),
                       F.when(~invalid, label).alias("label"),
                       F.when(~invalid, description).alias("description"),
                       F.when(~invalid, icon).alias("icon"))


def build_reaction_notifications(replayed: DataFrame, posts: DataFrame, topics: DataFrame, users: DataFrame,
                                 topic_users: DataFrame, notifications: DataFrame, reactions: DataFrame,
                                 reaction_users: DataFrame, day: datetime | None = None,
                                 threshold: int = 3, window: timedelta = timedelta(minutes=120)) -> DataFrame:
    """A day's notification table: created, throttled, collapsed, consolidated, and rebuilt after removals.

    ``day`` (UTC midnight) selects the notifications; by default the last day in
    the log. Earlier clicks count towards throttling and collapsing. When a
    reaction is withdrawn, what the post's author was told before goes, and one
    row for the reactions that remain takes its place, if there are any.
    """
    replayed = stage(replayed)
    first = (utc_day_start(replayed.select(F.max("ts")).scalar()) if day is None else F.lit(day).cast("timestamp"))
    end = first + F.expr("INTERVAL 1 DAY")
    known = replayed.filter(F.col("ts") < end)
    cands = notification_candidates(known, posts, users, topic_users)
    collapsed = collapse_by_post(throttle_notifications(cands, users), users)
    merged = consolidate_by_actor(collapsed, threshold, window).filter(F.col("ts") >= first)
    rebuilt = stage(rebuild_after_removal(known.filter(F.col("ts") >= first), notifications, reactions, reaction_users,
                                          users, posts, topics))
    withdrawn = rebuilt.select(F.col("post_id").alias("w_post_id"), F.col("created_at").alias("withdrawn_at"))
    created = (merged.join(withdrawn, (F.col("post_id") == F.col("w_post_id")) & (F.col("ts") <= F.col("withdrawn_at")),
                           "left_anti")
               .select(F.col("recipient_id").alias("user_id"), "post_id", F.col("ts").alias("created_at"),
                       F.lit("created").alias("origin"), "count", "consolidated", "reaction_icon", "username"))
    return created.unionByName(rebuilt.filter("count > 0").select(
        F.col("recipient_id").alias("user_id"), "post_id", "created_at", F.lit("rebuilt").alias("origin"), "count",
        F.lit(False).alias("consolidated"), "reaction_icon", "username"))
