"""From a raw log of reaction clicks to each member's current choice.

A click toggles: the first click on an emoji sets it, clicking the held emoji
withdraws it, clicking another emoji switches, and clicking the main reaction
over an emoji that carries a like clears both. A choice can only be changed
within the undo window after it was set.

The replay is a fold per ``(user_id, post_id)`` pair, but it does not need
arrays or Python. Two facts make it a handful of running window functions:

* every accepted click leaves either no choice or exactly the clicked value,
  so whether a choice is held after click *i* depends only on click *i-1*'s
  value: it alternates through runs of "cancelling" clicks and is reset to
  "held" by any other click (a parity over the last reset);
* a held choice that has aged past the undo window can never change again,
  because denied clicks do not move its clock. So the first click that comes
  ``undo_window`` or more after a held choice was set freezes the pair, and
  every later click on it is denied.

The windows share one partitioning and one sort, so the whole replay is one
shuffle of the log by pair. Window buffers spill, so a pair with an unusual
number of clicks is never materialised in memory as one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emojitally.config import DEFAULT_SETTINGS, ReactionSettings
from emojitally.functions.columns import in_values, micros_between, utc_date
from emojitally.operators.facts import post_audience, with_viewer_access

OUTCOMES = ("added", "removed", "switched", "cleared", "denied", "invalid")
ACCEPTED_CHANGES = ("added", "removed", "switched", "cleared")
REJECT_REASONS = ("duplicate", "no_user", "no_post", "not_visible", "invalid_value")
TOGGLE_COLUMNS = ("event_id", "ts", "received_at", "user_id", "post_id", "reaction_value", "client")
STATE_COLUMNS = ("user_id", "post_id", "reaction_value", "has_like", "is_plain_like", "set_at")


# ---------------------------------------------------------------- validation

def delivery_order() -> list:
    """Which delivery of an event id counts: the earliest to arrive.

    Copies that arrive at the same moment should be identical; if they are
    not, the one with the smallest values wins, NULL last, so the choice never
    depends on file order.
    """
    names = ("received_at", "user_id", "reaction_value", "client", "post_id", "ts")
    return [part for name in names for part in (F.col(name).isNull(), F.col(name))]


def first_deliveries(toggles: DataFrame) -> DataFrame:
    """One row per ``event_id``: the delivery that arrived first.

    An aggregate with ``min_by`` rather than a window, so redelivered copies are
    already collapsed inside each task before the shuffle on ``event_id``.
    """
    payload = F.struct(*[F.col(c) for c in TOGGLE_COLUMNS if c != "event_id"])
    order = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(delivery_order())])
    return (toggles.groupBy("event_id").agg(F.min_by(payload, order).alias("d")).select("event_id", "d.*"))


def reject_reason(clicks: DataFrame, posts: DataFrame, topics: DataFrame, categories: DataFrame,
                  users: DataFrame, topic_users: DataFrame,
                  settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``reject_reason`` (first match: no_user, no_post, not_visible, invalid_value, else NULL)."""
    audience = post_audience(posts, topics, categories)
    checked = with_viewer_access(clicks, audience, users, topic_users)
    no_post = ~F.col("post_found") | F.col("post_or_topic_deleted")
    v = F.col("reaction_value")
    reason = (F.when(F.col("user_id").isNull() | ~F.col("user_live"), "no_user")
              .when(no_post, "no_post")
              .when(~F.col("can_see"), "not_visible"))
    if settings.reject_own_posts:
        reason = reason.when(F.col("author_id") == F.col("user_id"), "own_post")
    reason = reason.when(v.isNull() | ~in_values(v, settings.valid), "invalid_value")
    return checked.withColumn("reject_reason", reason).select(*clicks.columns, "reject_reason")


def validate_toggles(toggles: DataFrame, posts: DataFrame, topics: DataFrame, categories: DataFrame,
                     users: DataFrame, topic_users: DataFrame,
                     settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every delivered click with the reason it would be rejected, repeats marked 'duplicate'."""
    w = Window.partitionBy("event_id").orderBy(*[c.asc_nulls_first() for c in delivery_order()])
    ranked = toggles.select(*TOGGLE_COLUMNS).withColumn("_n", F.row_number().over(w))
    firsts = reject_reason(ranked.filter(F.col("_n") == 1), posts, topics, categories, users, topic_users, settings)
    repeats = ranked.filter(F.col("_n") > 1).withColumn("reject_reason", F.lit("duplicate"))
    return firsts.unionByName(repeats).drop("_n")


def ingest_toggle_log(toggles: DataFrame, posts: DataFrame, topics: DataFrame, categories: DataFrame,
                      users: DataFrame, topic_users: DataFrame,
                      settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per event id (earliest delivery) with its ``reject_reason``."""
    return reject_reason(first_deliveries(toggles.select(*TOGGLE_COLUMNS)),
                         posts, topics, categories, users, topic_users, settings)


# ---------------------------------------------------------------- replay

def replay_clicks(clicks: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS,
                  initial_state: DataFrame | None = None) -> DataFrame:
    """Outcome of each click, replayed per pair in ``(ts, event_id)`` order.

    ``clicks`` holds event_id, ts, user_id, post_id, reaction_value and
    ``reject_reason`` (NULL, or 'invalid_value' for a click that only changes
    nothing). ``initial_state`` (user_id, post_id, reaction_value, set_at,
    set_event_id) is the choice each pair held before the first click.

    Returns the clicks with ``outcome``, ``previous_value``, ``new_value`` and,
    for the final-state step, ``accepted`` and ``state_*`` columns.
    """
    m = settings.main
    window_us = int(settings.undo_window.total_seconds() * 1_000_000)
    base = clicks.select(
        "event_id", "ts", "user_id", "post_id", "reaction_value",
        F.col("reject_reason").isNull().alias("valid"), F.lit(False).alias("seed"))
    if initial_state is not None:
        seeds = initial_state.select(
            F.col("set_event_id").alias("event_id"), F.col("set_at").alias("ts"), "user_id", "post_id",
            "reaction_value", F.lit(True).alias("valid"), F.lit(True).alias("seed"))
        base = seeds.unionByName(base)
    # Hash on the pair explicitly: a preceding join on post_id would otherwise
    # satisfy the window's clustering and put a popular post in one task.
    base = base.repartition("user_id", "post_id")

    w = Window.partitionBy("user_id", "post_id").orderBy(F.col("seed").desc(), "ts", "event_id")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.col("reaction_value")
    valid = F.col("valid")

    step1 = base.select(
        "*",
        F.sum(F.when(valid, 1).otherwise(0)).over(upto).alias("_vidx"),
        F.last(F.when(valid, v), ignorenulls=True).over(before).alias("_pv"),
        F.last(F.when(valid, F.col("ts")), ignorenulls=True).over(before).alias("_pts"),
    )
    clears = ((v == m) & in_values(F.col("_pv"), settings.counting)) if settings.main_over_reaction == "clear" \
        else F.lit(False)
    cancels = valid & (F.col("_vidx") > 1) & ((F.col("_pv") == v) | clears)
    step2 = step1.withColumn("_reset", F.max(F.when(valid & ~cancels, F.col("_vidx"))).over(upto))
    held = F.when(valid, ((F.col("_vidx") - F.col("_reset")) % 2) == 0)
    step3 = step2.withColumn("_held", held)
    step4 = step3.withColumn(
        "_pheld", F.coalesce(F.last(F.col("_held"), ignorenulls=True).over(before), F.lit(False)))
    freezes = valid & ~F.col("seed") & F.col("_pheld") & (
        micros_between(F.col("ts"), F.col("_pts")) >= F.lit(window_us))
    step5 = step4.withColumn("_frozen", F.max(freezes.cast("int")).over(upto) == 1)
    accepted = valid & ~F.col("_frozen")
    state = F.struct(F.when(F.col("_held"), v).alias("value"), F.col("ts").alias("at"),
                     F.col("event_id").alias("eid"))
    step6 = step5.withColumn("accepted", accepted).withColumn(
        "_state", F.last(F.when(F.col("accepted"), state), ignorenulls=True).over(upto))
    # The state before this click: for an accepted click it is the previous
    # valid click's; for a denied or invalid click it is the current state.
    prev_accepted = F.when(F.col("_pheld"), F.col("_pv"))
    outcome = (F.when(~valid, "invalid")
               .when(F.col("_frozen"), "denied")
               .when(~F.col("_pheld"), "added")
               .when(~F.col("_held") & (F.col("_pv") == v), "removed")
               .when(~F.col("_held"), "cleared")
               .otherwise("switched"))
    return step6.select(
        "event_id", "ts", "user_id", "post_id", "reaction_value", "seed", "accepted",
        outcome.alias("outcome"),
        F.when(F.col("accepted"), prev_accepted).otherwise(F.col("_state.value")).alias("previous_value"),
        F.col("_state.value").alias("new_value"),
        F.col("_state.at").alias("state_at"), F.col("_state.eid").alias("state_event_id"),
    ).filter(~F.col("seed")).drop("seed")


def final_state(replayed: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each pair's choice after its last accepted click, in the stored layout.

    Grouping on the same pair key as the replay window reuses its partitioning,
    so this adds no shuffle.
    """
    last = (replayed.filter(F.col("accepted"))
            .groupBy("user_id", "post_id")
            .agg(F.max_by(F.struct(F.col("new_value").alias("value"), F.col("state_at").alias("at"),
                                   F.col("state_event_id").alias("eid")),
                          F.struct("ts", "event_id")).alias("s"))
            .filter(F.col("s.value").isNotNull()))
    return with_like_flags(last.select(
        "user_id", "post_id", F.col("s.value").alias("reaction_value"), F.col("s.at").alias("set_at"),
        F.col("s.eid").alias("set_event_id")), settings)


def with_like_flags(state: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    v = F.col("reaction_value")
    return state.withColumns({
        "has_like": (v == settings.main) | in_values(v, settings.counting),
        "is_plain_like": v == settings.main,
    }).select(*STATE_COLUMNS, "set_event_id")


def merge_state(stored: DataFrame, replayed: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Upsert a replayed slice into a stored state.

    Pairs the slice touched take their new choice (or disappear when it was
    withdrawn); all other stored pairs are kept unchanged.
    """
    touched = (replayed.filter(F.col("accepted")).select("user_id", "post_id").dropDuplicates())
    kept = stored.join(touched, ["user_id", "post_id"], "left_anti")
    return kept.select(*STATE_COLUMNS, "set_event_id").unionByName(final_state(replayed, settings))


# ---------------------------------------------------------------- stored layout

def materialize_state(state: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per post and value held: holders, stored user count (NULL for M) and live likes."""
    return (state.groupBy("post_id", "reaction_value")
            .agg(F.count(F.lit(1)).alias("holders"),
                 F.count(F.when(F.col("has_like"), 1)).alias("live_likes"))
            .select("post_id", "reaction_value", "holders",
                    F.when(F.col("reaction_value") == settings.main, F.lit(None).cast("bigint"))
                    .otherwise(F.col("holders")).alias("reaction_users_count"),
                    "live_likes"))


def state_tables(state: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """The stored tables (reactions, reaction_users, post_actions) for a state.

    Ids are derived from event ids, so a rerun on the same input writes the
    same tables: a reaction user and a like take the id of the click that set
    the choice; an emoji row takes the smallest such id among its holders.
    Values with no holders have no emoji row.
    """
    rows = (state.groupBy("post_id", "reaction_value")
            .agg(F.min("set_event_id").alias("id"), F.min("set_at").alias("created_at"),
                 F.max("set_at").alias("updated_at"),
                 F.count(F.when(F.col("reaction_value") != settings.main, 1)).alias("n")))
    reactions = rows.select(
        "id", "post_id", F.lit(0).alias("reaction_type"), "reaction_value",
        F.when(F.col("reaction_value") == settings.main, F.lit(None).cast("bigint"))
        .otherwise(F.col("n")).alias("reaction_users_count"), "created_at", "updated_at")
    reaction_users = (state.filter(~F.col("is_plain_like"))
                      .join(rows.select("post_id", "reaction_value", F.col("id").alias("reaction_id")),
                            ["post_id", "reaction_value"], "inner")
                      .select(F.col("set_event_id").alias("id"), "reaction_id", "user_id", "post_id",
                              F.col("set_at").alias("created_at"), F.col("set_at").alias("updated_at")))
    post_actions = (state.filter(F.col("has_like"))
                    .select(F.col("set_event_id").alias("id"), "post_id", "user_id",
                            F.lit(2).alias("post_action_type_id"), F.col("set_at").alias("created_at"),
                            F.col("set_at").alias("updated_at"), F.lit(None).cast("timestamp").alias("deleted_at"),
                            F.lit(None).cast("bigint").alias("deleted_by_id")))
    return {"reactions": reactions, "reaction_users": reaction_users, "post_actions": post_actions}


# ---------------------------------------------------------------- derived logs

def reaction_change_events(replayed: DataFrame, posts: DataFrame, topics: DataFrame, categories: DataFrame,
                           topic_users: DataFrame) -> DataFrame:
    """One message per accepted change: the emoji whose counts moved and who may receive it.

    The member list of each private topic is built once per topic and joined
    by ``topic_id``; public and restricted topics carry no list.
    """
    audience = post_audience(posts, topics, categories).select(
        F.col("post_id").alias("a_post_id"), "topic_id", "is_private", "read_restricted")
    members = (topic_users.filter(F.col("allowed")).groupBy(F.col("topic_id").alias("m_topic_id"))
               .agg(F.array_sort(F.collect_set("user_id")).alias("members")))
    changes = replayed.filter(F.col("outcome").isin(*ACCEPTED_CHANGES))
    j = (changes.join(audience, F.col("post_id") == F.col("a_post_id"), "left")
         .join(members, F.col("topic_id") == F.col("m_topic_id"), "left"))
    kind = (F.when(F.col("is_private"), "private").when(F.col("read_restricted"), "restricted")
            .otherwise("public"))
    return j.select(
        "event_id", "topic_id", "post_id",
        F.array_distinct(F.array_compact(F.array("reaction_value", "previous_value"))).alias("reactions"),
        kind.alias("audience"),
        F.when(F.col("is_private"), F.coalesce(F.col("members"), F.array().cast("array<bigint>")))
        .alias("allowed_user_ids"))


def toggle_outcome_daily(replayed: DataFrame) -> DataFrame:
    """Clicks per UTC day and outcome."""
    return (replayed.groupBy(utc_date("ts").alias("day"), "outcome")
            .agg(F.count(F.lit(1)).alias("clicks")))


def late_click_report(toggles: DataFrame, live_limit_seconds: int = 3600) -> DataFrame:
    """Per day of arrival: clicks, late ones (over the live limit), early ones, and the largest lag."""
    firsts = first_deliveries(toggles.select(*TOGGLE_COLUMNS))
    lag_us = micros_between(F.col("received_at"), F.col("ts"))
    return (firsts.withColumn("_lag", lag_us)
            .groupBy(utc_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(F.col("_lag") > live_limit_seconds * 1_000_000, 1)).alias("late"),
                 F.count(F.when(F.col("received_at") < F.col("ts"), 1)).alias("early"),
                 F.floor(F.max("_lag") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds")))


def approx_daily_reactors(accepted: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per day: an HLL++ estimate of distinct clicking members and the exact click count."""
    return (accepted.groupBy(utc_date("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", relative_error).cast("bigint").alias("reactors"),
                 F.count(F.lit(1)).alias("clicks")))


def approx_top_reacted_posts(toggles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most clicked posts, counting each event id once.

    A redelivered event counts for the post of its first delivery. Counts are
    combined per task before the shuffle, and the top ``k`` is taken per
    partition before a final merge of ``k`` rows per task. The counts are
    exact, which is within any error bound.
    """
    order = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(delivery_order())])
    counts = (toggles.groupBy("event_id").agg(F.min_by("post_id", order).alias("post_id"))
              .groupBy("post_id").agg(F.count(F.lit(1)).alias("est_clicks")))
    top = counts.orderBy(F.col("est_clicks").desc(), F.col("post_id").asc()).limit(k)
    # At most k rows reach this window, so its single partition is bounded.
    w = Window.orderBy(F.col("est_clicks").desc(), F.col("post_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "post_id", "est_clicks")


def apply_summary_deltas(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Update stored per-post emoji counts from change rows alone, then re-rank.

    ``stored`` has post_id, reaction_value, count; ``changes`` are replay rows
    (previous_value loses one, new_value gains one). Zero rows are dropped.
    """
    from emojitally.operators.aggregates import rank_within_post

    deltas = changes.select("post_id", F.explode(F.array(
        F.struct(F.col("previous_value").alias("reaction_value"), F.lit(-1).cast("bigint").alias("d")),
        F.struct(F.col("new_value").alias("reaction_value"), F.lit(1).cast("bigint").alias("d")))).alias("x")
    ).select("post_id", "x.reaction_value", "x.d").filter(F.col("reaction_value").isNotNull())
    summed = (stored.select("post_id", "reaction_value", F.col("count").cast("bigint").alias("d"))
              .unionByName(deltas)
              .groupBy("post_id", "reaction_value").agg(F.sum("d").alias("count"))
              .filter(F.col("count") > 0))
    return rank_within_post(summed).select("post_id", "reaction_value", "count", "rank")


def topic_view_of_state(state: DataFrame, posts: DataFrame, settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The topic page's view (see `topic_post_view`) of a replayed state, a row for each post."""
    from emojitally.operators.aggregates import rank_within_post, topic_post_view

    held = state.groupBy("post_id", "reaction_value").agg(F.count(F.lit(1)).alias("count"))
    members = state.groupBy("post_id").agg(F.count(F.lit(1)).alias("reaction_users_count"))
    return topic_post_view(posts, rank_within_post(held), members, settings)


def refresh_topic_view(view: DataFrame, changes: DataFrame, posts: DataFrame,
                       settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring a stored topic view up to date from change rows alone.

    A member has one choice per post, so a post gains a reactor where a choice
    follows none and loses one where none follows a choice; a switch changes
    neither. Only posts with changes, and those new to the view, are built anew.
    """
    from emojitally.operators.aggregates import topic_post_view

    changes = changes.filter(F.col("outcome").isin(*ACCEPTED_CHANGES))
    gained = F.col("new_value").isNotNull().cast("int") - F.col("previous_value").isNotNull().cast("int")
    gains = changes.groupBy("post_id").agg(F.sum(gained).alias("gained"))
    stale = (posts.select(F.col("id").alias("post_id"), "topic_id")
             .join(view.select("post_id", "reactions", "reaction_users_count"), "post_id", "left")
             .join(gains, "post_id", "left").filter("gained is not null or reactions is null"))
    held = stale.select("post_id", F.explode("reactions").alias("r")).select("post_id", "r.reaction_value", "r.count")
    members = stale.select("post_id", (F.coalesce("reaction_users_count", F.lit(0)) + F.coalesce("gained", F.lit(0)))
                           .alias("reaction_users_count"))
    rebuilt = topic_post_view(stale.select(F.col("post_id").alias("id"), "topic_id"), apply_summary_deltas(held, changes),
                              members, settings)
    return view.join(rebuilt.select("post_id"), "post_id", "left_anti").select(*rebuilt.columns).unionByName(rebuilt)
