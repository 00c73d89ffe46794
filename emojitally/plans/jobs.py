"""Ready-to-run jobs over a folder of forum tables.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns the job's result as a lazy DataFrame with a fixed set of columns. The
site settings for these jobs are ``SITE``: the default reactions, ``-1``
excluded from liking, and ``otter`` deleted from the emoji catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emojitally.config import ReactionSettings
from emojitally.operators import aggregates as agg
from emojitally.operators import facts, feeds, maintenance, members, notifications, sync, toggles
from emojitally.session import stage
from emojitally.sources.tables import ForumStore

SITE = ReactionSettings(deleted_emoji=("otter",))
LIKE_COLUMNS = ("id", "post_id", "user_id", "created_at")


def store(spark: SparkSession, path: str) -> ForumStore:
    return ForumStore(spark, path)


# ---------------------------------------------------------------- facts

def classify_reactions(spark: SparkSession, path: str) -> DataFrame:
    """Label each emoji row main, excluded, counting or retired, and whether it is valid."""
    s = store(spark, path)
    return facts.classify_reactions(s.reactions, SITE).select("id", "post_id", "reaction_value", "kind", "is_valid")


def live_likes(spark: SparkSession, path: str) -> DataFrame:
    """Likes currently in force."""
    return facts.live_likes(store(spark, path).post_actions).select(*LIKE_COLUMNS)


def known_emoji_reactions(spark: SparkSession, path: str) -> DataFrame:
    """Emoji rows whose emoji still exists."""
    return facts.known_emoji_reactions(store(spark, path).reactions, SITE).select(
        "id", "post_id", "reaction_value", "reaction_users_count")


def undo_eligibility(spark: SparkSession, path: str) -> DataFrame:
    """Which stored reactions can still be undone at the newest reaction's time."""
    return facts.undo_eligibility(store(spark, path).reaction_users, SITE).select(
        "id", "user_id", "post_id", "created_at", "can_undo")


def visible_posts(spark: SparkSession, path: str) -> DataFrame:
    """Whether each member who reacted to or liked a post may still see it."""
    s = store(spark, path)
    return facts.visible_posts(s.reaction_users, s.post_actions, s.posts, s.topics, s.categories, s.users,
                               s.topic_users)


def reaction_facts(spark: SparkSession, path: str) -> DataFrame:
    """Each member's reaction joined to its emoji row."""
    s = store(spark, path)
    return facts.reaction_facts(s.reaction_users, s.reactions).select(
        "id", "reaction_id", "user_id", "post_id", "reaction_post_id", "reaction_value", "reaction_users_count",
        "created_at")


def _plain(rule: str):
    def job(spark: SparkSession, path: str) -> DataFrame:
        s = store(spark, path)
        return facts.plain_likes(s.post_actions, s.reaction_users, s.reactions, rule, SITE).select(*LIKE_COLUMNS)
    return job


def plain_likes_summary(spark: SparkSession, path: str) -> DataFrame:
    """Live likes the post summary counts as the main reaction."""
    return _plain("summary")(spark, path)


def plain_likes_valid(spark: SparkSession, path: str) -> DataFrame:
    """Live likes not backed by a valid emoji reaction."""
    return _plain("valid")(spark, path)


def plain_likes_resolved(spark: SparkSession, path: str) -> DataFrame:
    """Live likes whose member has no reaction that resolves to an emoji row on the post."""
    return _plain("resolved")(spark, path)


def plain_likes_any(spark: SparkSession, path: str) -> DataFrame:
    """Live likes whose member has no reaction record at all on the post."""
    return _plain("any")(spark, path)


def plain_likes_counting(spark: SparkSession, path: str) -> DataFrame:
    """Live likes that are not the shadow of a counting emoji reaction."""
    return _plain("counting")(spark, path)


def likers_without_reaction(spark: SparkSession, path: str) -> DataFrame:
    """Each post's likers who left no emoji reaction on it."""
    s = store(spark, path)
    return facts.likers_without_reaction(s.post_actions, s.reaction_users)


def activity_without_reactions(spark: SparkSession, path: str) -> DataFrame:
    """Activity rows whose actor did not also react to the target post."""
    s = store(spark, path)
    return facts.activity_without_reactions(s.user_actions, s.reaction_users).select(
        "id", "action_type", "user_id", "acting_user_id", "target_post_id", "created_at")


def viewer_reaction(spark: SparkSession, path: str) -> DataFrame:
    """The choice every member shows on every post they reacted to or liked."""
    s = store(spark, path)
    return facts.viewer_reaction(s.reactions, s.reaction_users, s.post_actions, SITE)


def viewer_used_main(spark: SparkSession, path: str) -> DataFrame:
    """Whether each live like is a plain use of the main reaction."""
    s = store(spark, path)
    return facts.viewer_used_main(s.post_actions, s.reaction_users, s.reactions, SITE)


def shadow_likes(spark: SparkSession, path: str) -> DataFrame:
    """Each live like paired with the counting emoji reaction behind it."""
    s = store(spark, path)
    return facts.shadow_likes(s.post_actions, s.reaction_users, s.reactions, SITE)


def resolve_mentions(spark: SparkSession, path: str) -> DataFrame:
    """Post excerpts with @mentions replaced by members' full names."""
    s = store(spark, path)
    return facts.resolve_mentions(s.posts, s.users)


# ---------------------------------------------------------------- aggregates

def reaction_user_counts(spark: SparkSession, path: str) -> DataFrame:
    """Every emoji row's user count recomputed."""
    s = store(spark, path)
    return agg.reaction_user_counts(s.reactions, s.reaction_users)


def post_reaction_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per post, the ranked count of each emoji with plain likes added to the main reaction."""
    s = store(spark, path)
    return agg.post_reaction_summary(s.reactions, s.reaction_users, s.post_actions, SITE)


def post_reactor_count(spark: SparkSession, path: str) -> DataFrame:
    """Distinct members who liked or reacted, per post."""
    s = store(spark, path)
    return agg.post_reactor_count(s.posts, s.post_actions, s.reactions, s.reaction_users)


def approx_post_reactor_count(spark: SparkSession, path: str) -> DataFrame:
    """Sketch-based estimate of distinct reacting members per post."""
    s = store(spark, path)
    return agg.approx_post_reactor_count(s.posts, s.post_actions, s.reactions, s.reaction_users)


def topic_post_view(spark: SparkSession, path: str) -> DataFrame:
    """The per-post reaction view a topic page shows."""
    s = store(spark, path)
    summary = agg.post_reaction_summary(s.reactions, s.reaction_users, s.post_actions, SITE)
    count = agg.post_reactor_count(s.posts, s.post_actions, s.reactions, s.reaction_users)
    return agg.topic_post_view(s.posts, summary, count, SITE)


def personal_topic_view(spark: SparkSession, path: str) -> DataFrame:
    """The topic page's reaction view for every member with a relation to the topic, their own reaction included."""
    s = store(spark, path)
    relations = s.topic_users.select("user_id", "topic_id").filter("user_id is not null and topic_id is not null")
    pairs = relations.distinct().join(s.posts.select(F.col("id").alias("post_id"), "topic_id"), "topic_id")
    audience = facts.post_audience(s.posts, s.topics, s.categories)
    seen = (facts.with_viewer_access(pairs.select("user_id", "post_id"), audience, s.users, s.topic_users)
            .filter("user_live and post_live and can_see").select("user_id", "post_id"))
    return agg.personal_topic_view(seen, topic_post_view(spark, path), viewer_reaction(spark, path),
                                   viewer_used_main(spark, path))


def daily_reaction_report(spark: SparkSession, path: str) -> DataFrame:
    """Wide daily report for 2023-2024: like_count and one count per enabled emoji."""
    s = store(spark, path)
    return agg.daily_reaction_report(s.reactions, s.reaction_users, s.post_actions,
                                     date(2023, 1, 1), date(2024, 12, 31), SITE)


def daily_reaction_report_long(spark: SparkSession, path: str) -> DataFrame:
    """Long daily report for 2023-2024: one row per day and value with a non-zero count."""
    s = store(spark, path)
    return agg.daily_reaction_report_long(s.reactions, s.reaction_users, s.post_actions,
                                          date(2023, 1, 1), date(2024, 12, 31), SITE)


def engagement_totals(spark: SparkSession, path: str) -> DataFrame:
    """The headline like and reaction totals."""
    return sync.totals_of(store(spark, path))


def reaction_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Stored reaction count per enabled emoji."""
    return agg.reaction_breakdown(store(spark, path).reactions, SITE)


def migration_report(spark: SparkSession, path: str) -> DataFrame:
    """Totals with change indicators against an all-zero snapshot, plus the emoji breakdown."""
    s = store(spark, path)
    return agg.migration_report(sync.totals_of(s), agg.reaction_breakdown(s.reactions, SITE))


def counter_drift(spark: SparkSession, path: str) -> DataFrame:
    """Stored counters that disagree with a recount."""
    s = store(spark, path)
    return agg.counter_drift(s.posts, s.topics, s.users, s.reactions, s.reaction_users, s.post_actions,
                             s.user_actions)


# ---------------------------------------------------------------- feeds

def top_reactors(spark: SparkSession, path: str) -> DataFrame:
    """Per post and emoji, the total and the 27 newest members."""
    s = store(spark, path)
    return feeds.top_reactors(s.posts, s.post_actions, s.reactions, s.reaction_users, s.users, SITE)


def _given(s: ForumStore) -> DataFrame:
    return feeds.given_candidates(s.reaction_users, s.reactions, s.posts, s.topics, s.categories, s.users,
                                  s.topic_users)


def _received(s: ForumStore) -> DataFrame:
    return feeds.received_rows(s.reaction_users, s.reactions, s.posts, s.topics, s.categories, s.users,
                               s.post_actions, SITE)


def reactions_given(spark: SparkSession, path: str) -> DataFrame:
    """First page of every member's given-reactions feed."""
    return feeds.given_page(_given(store(spark, path)), settings=SITE)


def given_next_page(spark: SparkSession, path: str) -> DataFrame:
    """Second page of every member's given-reactions feed, from the last reaction on the first."""
    candidates = stage(_given(store(spark, path)))
    cursors = (feeds.given_page(candidates, settings=SITE).groupBy("user_id")
               .agg(F.max_by("reaction_user_id", "rank").alias("before_reaction_user_id")))
    return feeds.given_page(candidates, cursors, SITE)


def reactions_received(spark: SparkSession, path: str) -> DataFrame:
    """First page of every author's received-reactions feed."""
    s = store(spark, path)
    return feeds.reactions_received(s.reaction_users, s.reactions, s.posts, s.topics, s.categories, s.users, SITE)


def received_with_likes(spark: SparkSession, path: str) -> DataFrame:
    """Received feed with plain likes merged in."""
    return feeds.received_page(_received(store(spark, path)), settings=SITE)


def received_next_page(spark: SparkSession, path: str) -> DataFrame:
    """Second page of every author's received feed, from the cursors that the first leaves."""
    rows = stage(_received(store(spark, path)))
    cursors = feeds.feed_cursors(feeds.received_page(rows, settings=SITE))
    return feeds.received_page(rows, cursors, settings=SITE)


def received_from_actor(spark: SparkSession, path: str) -> DataFrame:
    """Every author's received feed narrowed to each member who reacted to or liked their posts."""
    s = store(spark, path)
    known = _received(s).join(s.users.select(F.col("id").alias("actor_id")), "actor_id", "left_semi")
    return feeds.received_page(known, by_actor=True, settings=SITE).select(
        "author_id", "actor_id", "rank", "source", "id", "post_id", "reaction_value", "created_at")


def feed_cursors(spark: SparkSession, path: str) -> DataFrame:
    """Next-page cursors of every author's received feed."""
    return feeds.feed_cursors(received_with_likes(spark, path))


def first_reaction_badge(spark: SparkSession, path: str) -> DataFrame:
    """Each member's first reaction on an eligible post."""
    s = store(spark, path)
    return feeds.first_reaction_badge(s.reaction_users, feeds.badge_eligible_posts(s.posts, s.topics, s.categories))


def export_feed_json(spark: SparkSession, path: str) -> DataFrame:
    """Every reaction as a nested JSON record."""
    s = store(spark, path)
    return feeds.export_feed_json(s.reaction_users, s.reactions, s.users, s.posts, s.topics)


# ---------------------------------------------------------------- click log

def ingested(s: ForumStore) -> DataFrame:
    return toggles.ingest_toggle_log(s.reaction_toggles, s.posts, s.topics, s.categories, s.users, s.topic_users,
                                     SITE)


def replayable(clicks: DataFrame) -> DataFrame:
    """Clicks that reach the replay: accepted ones and those with an invalid value."""
    return clicks.filter(F.col("reject_reason").isNull() | (F.col("reject_reason") == "invalid_value"))


def replayed(s: ForumStore) -> DataFrame:
    return toggles.replay_clicks(replayable(ingested(s)), SITE)


def validate_toggles(spark: SparkSession, path: str) -> DataFrame:
    """Every delivered click with its reject reason, repeats included."""
    s = store(spark, path)
    return toggles.validate_toggles(s.reaction_toggles, s.posts, s.topics, s.categories, s.users, s.topic_users,
                                    SITE)


def ingest_toggle_log(spark: SparkSession, path: str) -> DataFrame:
    """One row per click event with its reject reason."""
    return ingested(store(spark, path))


def replay_toggles(spark: SparkSession, path: str) -> DataFrame:
    """Outcome of every replayed click."""
    return replayed(store(spark, path)).select(
        "event_id", "user_id", "post_id", "ts", "reaction_value", "outcome", "previous_value", "new_value")


def apply_toggle_log(spark: SparkSession, path: str) -> DataFrame:
    """Each pair's current choice after replaying the whole log."""
    return toggles.final_state(replayed(store(spark, path)), SITE).select(*toggles.STATE_COLUMNS)


def materialize_state(spark: SparkSession, path: str) -> DataFrame:
    """The replayed state in the stored layout: holders, user counts and likes per emoji row."""
    state = toggles.final_state(replayed(store(spark, path)), SITE)
    return toggles.materialize_state(state, SITE)


def reaction_change_events(spark: SparkSession, path: str) -> DataFrame:
    """One change message per accepted click."""
    s = store(spark, path)
    return toggles.reaction_change_events(replayed(s), s.posts, s.topics, s.categories, s.topic_users)


def toggle_outcome_daily(spark: SparkSession, path: str) -> DataFrame:
    """Clicks per day and replay outcome."""
    return toggles.toggle_outcome_daily(replayed(store(spark, path)))


def late_click_report(spark: SparkSession, path: str) -> DataFrame:
    """How late clicks arrive, per day of arrival."""
    return toggles.late_click_report(store(spark, path).reaction_toggles)


def approx_daily_reactors(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct members with accepted clicks per day."""
    accepted = ingested(store(spark, path)).filter(F.col("reject_reason").isNull())
    return toggles.approx_daily_reactors(accepted)


def approx_top_reacted_posts(spark: SparkSession, path: str) -> DataFrame:
    """The 100 most clicked posts."""
    return toggles.approx_top_reacted_posts(store(spark, path).reaction_toggles, 100)


# ---------------------------------------------------------------- like sync

def _changes(s: ForumStore):
    inserted = sync.backfill_missing_likes(s.reaction_users, s.reactions, s.post_actions, SITE)
    recovered = sync.recover_trashed_likes(s.post_actions, s.reaction_users, s.reactions, SITE)
    trashed = sync.trash_excluded_likes(s.post_actions, s.reaction_users, s.reactions, SITE)
    return inserted, recovered, trashed


def _settled(s: ForumStore):
    """The like changes, stored once for all that reads them."""
    inserted, recovered, trashed = (frame.select(*sync.POST_ACTION_COLUMNS) for frame in _changes(s))
    stored = sync.staged_changes({"inserted": inserted, "recovered": recovered, "trashed": trashed}, stage)
    return stored["inserted"], stored["recovered"], stored["trashed"]


def _likes_after(s: ForumStore, inserted, recovered, trashed) -> DataFrame:
    return sync.apply_like_changes(s.post_actions, inserted, recovered, trashed)


def backfill_missing_likes(spark: SparkSession, path: str) -> DataFrame:
    """The missing likes behind reactions that count as likes."""
    s = store(spark, path)
    return sync.backfill_missing_likes(s.reaction_users, s.reactions, s.post_actions, SITE).select(
        "post_id", "user_id", "post_action_type_id", "created_at", "updated_at")


def recover_trashed_likes(spark: SparkSession, path: str) -> DataFrame:
    """Trashed likes restored because a liking reaction stands behind them."""
    s = store(spark, path)
    return sync.recover_trashed_likes(s.post_actions, s.reaction_users, s.reactions, SITE).select(
        "id", "post_id", "user_id", "created_at", "updated_at", "deleted_at", "deleted_by_id")


def trash_excluded_likes(spark: SparkSession, path: str) -> DataFrame:
    """Live likes trashed because their reaction is excluded from liking."""
    s = store(spark, path)
    return sync.trash_excluded_likes(s.post_actions, s.reaction_users, s.reactions, SITE).select(
        "id", "post_id", "user_id", "deleted_at")


def backfill_user_actions(spark: SparkSession, path: str) -> DataFrame:
    """Missing LIKE and WAS_LIKED rows for created or restored likes."""
    s = store(spark, path)
    inserted, recovered, _ = _changes(s)
    return sync.backfill_user_actions(inserted.unionByName(recovered), s.posts, s.user_actions).select(
        "action_type", "user_id", "acting_user_id", "target_post_id", "target_topic_id", "created_at")


def delete_excluded_user_actions(spark: SparkSession, path: str) -> DataFrame:
    """Activity rows of the likes just trashed."""
    s = store(spark, path)
    _, _, trashed = _changes(s)
    return sync.delete_excluded_user_actions(trashed, s.posts, s.user_actions).select(
        "id", "action_type", "user_id", "acting_user_id", "target_post_id")


def recount_post_likes(spark: SparkSession, path: str) -> DataFrame:
    """Live likes of the posts a sync touched."""
    s = store(spark, path)
    ins, rec, tr = _settled(s)
    return sync.recount_post_likes(_likes_after(s, ins, rec, tr),
                                   sync.affected_posts(sync.changed_pairs(ins, rec, tr), s.posts))


def recount_topic_likes(spark: SparkSession, path: str) -> DataFrame:
    """Like totals of the topics a sync touched."""
    s = store(spark, path)
    ins, rec, tr = _settled(s)
    post_counts = sync.recount_post_likes(_likes_after(s, ins, rec, tr),
                                          sync.affected_posts(sync.changed_pairs(ins, rec, tr), s.posts))
    return sync.recount_topic_likes(s.posts, s.topics, post_counts)


def recount_user_stats(spark: SparkSession, path: str) -> DataFrame:
    """Likes given and received for the members a sync touched."""
    s = store(spark, path)
    settled = sync.settle_changes(s, SITE)
    actors, authors = sync.affected_members(settled.pairs(), s.posts)
    return sync.recount_user_stats(settled.activity_after, s.users, actors, authors)


def recount_daily_likes(spark: SparkSession, path: str) -> DataFrame:
    """The per-day likes-given table after a sync."""
    s = store(spark, path)
    settled = sync.settle_changes(s, SITE)
    actors, authors = sync.affected_members(settled.pairs(), s.posts)
    return sync.recount_daily_likes(settled.activity_after, s.given_daily_likes,
                                    actors.unionByName(authors).dropDuplicates())


def refresh_topic_liked(spark: SparkSession, path: str) -> DataFrame:
    """Whether each touched member still likes each touched topic."""
    s = store(spark, path)
    ins, rec, tr = _settled(s)
    return sync.refresh_topic_liked(sync.changed_pairs(ins, rec, tr), s.posts, _likes_after(s, ins, rec, tr))


def sync_likes(spark: SparkSession, path: str) -> DataFrame:
    """Reconcile likes and report every total before and after."""
    return sync.sync_likes(store(spark, path), SITE, checkpoint=stage)


def totals_diff(spark: SparkSession, path: str) -> DataFrame:
    """How the totals would change if clap stopped counting as a like."""
    s = store(spark, path)
    what_if = SITE.with_(excluded_from_like=("-1", "clap"))
    return sync.sync_likes(s, what_if, checkpoint=stage)


# ---------------------------------------------------------------- members

def reactor_retention(spark: SparkSession, path: str) -> DataFrame:
    """How many of each month's new reactors still react or like in each later month."""
    s = store(spark, path)
    return members.reactor_retention(s.reaction_users, s.post_actions)


def member_reputation(spark: SparkSession, path: str) -> DataFrame:
    """Every member's standing, where likes from well-liked members weigh more."""
    s = store(spark, path)
    return members.member_reputation(s.post_actions, s.posts)


# ---------------------------------------------------------------- maintenance

def purge_user_reactions(spark: SparkSession, path: str) -> DataFrame:
    """Emoji rows after removing deleted members' reactions."""
    s = store(spark, path)
    return maintenance.purge_user_reactions(s.users, s.reactions, s.reaction_users).report


def reset_main_reaction_rows(spark: SparkSession, path: str) -> DataFrame:
    """Main-reaction emoji rows reset to no users and a NULL count."""
    s = store(spark, path)
    return maintenance.reset_main_reaction_rows(s.reactions, s.reaction_users, SITE).report


def merge_reaction_alias(spark: SparkSession, path: str) -> DataFrame:
    """Emoji rows after renaming thumbsup to +1."""
    s = store(spark, path)
    return maintenance.merge_reaction_alias(s.reactions, s.reaction_users).report


def repair_reaction_store(spark: SparkSession, path: str) -> DataFrame:
    """Every reaction that is left, with its emoji, after repairing the stored reaction tables."""
    s = store(spark, path)
    return maintenance.repair_reaction_store(s.users, s.reactions, s.reaction_users).report


def audit_integrity(spark: SparkSession, path: str) -> DataFrame:
    """Integrity findings in the stored reaction tables."""
    s = store(spark, path)
    return maintenance.audit_integrity(s.reactions, s.reaction_users, s.post_actions, SITE)


# ---------------------------------------------------------------- notifications

def notification_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Notification candidates for post authors from the replayed log."""
    s = store(spark, path)
    return notifications.notification_candidates(replayed(s), s.posts, s.users, s.topic_users)


def throttle_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Candidates kept under each author's frequency setting."""
    s = store(spark, path)
    return notifications.throttle_notifications(
        notifications.notification_candidates(replayed(s), s.posts, s.users, s.topic_users), s.users)


def collapse_by_post(spark: SparkSession, path: str) -> DataFrame:
    """Throttled notifications collapsed per post for 'always' authors."""
    s = store(spark, path)
    cands = notifications.notification_candidates(replayed(s), s.posts, s.users, s.topic_users)
    return notifications.collapse_by_post(notifications.throttle_notifications(cands, s.users), s.users)


def consolidate_by_actor(spark: SparkSession, path: str) -> DataFrame:
    """Collapsed notifications with one actor's bursts consolidated, those already sent included."""
    return notifications.consolidate_by_actor(collapse_by_post(spark, path),
                                              notifications=store(spark, path).notifications)


def rebuild_after_removal(spark: SparkSession, path: str) -> DataFrame:
    """Notifications rebuilt for posts whose reactions were withdrawn."""
    s = store(spark, path)
    return notifications.rebuild_after_removal(replayed(s), s.notifications, s.reactions, s.reaction_users,
                                               s.users, s.posts, s.topics)


def notification_digest(spark: SparkSession, path: str) -> DataFrame:
    """Label, description and icon of each stored reaction notification."""
    return notifications.notification_digest(store(spark, path).notifications)


def build_reaction_notifications(spark: SparkSession, path: str) -> DataFrame:
    """The notification table for the last day of the click log."""
    s = store(spark, path)
    return notifications.build_reaction_notifications(
        replayed(s), s.posts, s.topics, s.users, s.topic_users, s.notifications, s.reactions, s.reaction_users)
