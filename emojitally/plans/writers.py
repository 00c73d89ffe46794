"""Jobs that write their results as new tables.

Every writer takes the folder of input tables and an output folder and
writes complete new tables (Parquet has no in-place update). A stopped job can
simply be run again and produces the same tables: ids are derived from the data, never from a counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emojitally.operators import feeds, maintenance, sync, toggles
from emojitally.plans import jobs
from emojitally.session import stage
from emojitally.sources.sinks import write_json_lines, write_table, write_tables
from emojitally.sources.tables import SCHEMAS, ForumStore, read_if_there



def ingest_click_files(spark: SparkSession, raw_dir: str, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Read raw click files with the declared schema, drop redeliveries and validate.

    Accepted clicks go to ``<out_dir>/accepted``; rejected ones, with their
    reason, to ``<out_dir>/quarantine``. Both are rewritten as a whole, so a
    rerun after a stop neither loses nor repeats clicks.
    """
    raw = spark.read.schema(SCHEMAS["reaction_toggles"]).parquet(raw_dir)
    s = ForumStore(spark, tables_dir)
    checked = stage(toggles.ingest_toggle_log(raw, s.posts, s.topics, s.categories, s.users, s.topic_users,
                                              jobs.SITE))
    return write_tables({"accepted": checked.filter(F.col("reject_reason").isNull()).drop("reject_reason"),
                         "quarantine": checked.filter(F.col("reject_reason").isNotNull())}, out_dir)


def apply_toggle_log(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Replay the whole click log and write the state and the stored reaction tables."""
    s = ForumStore(spark, tables_dir)
    replayed = stage(jobs.replayed(s))
    state = stage(toggles.final_state(replayed, jobs.SITE))
    tables = toggles.state_tables(state, jobs.SITE)
    tables["state"] = state
    tables["outcomes"] = replayed.select("event_id", "user_id", "post_id", "ts", "reaction_value", "outcome",
                                         "previous_value", "new_value")
    return write_tables(tables, out_dir)


class StateStore:
    """A reaction state stored as numbered versions plus a table of applied slices.

    Clicks are delivered more than once, also in different slices. So each version
    comes with the ids of the clicks it added, and a click that an earlier one
    holds is passed over.

    Applying a slice writes the merged state as the next version and then
    appends the slice's name to the table; that row is the commit. A slice
    already there is skipped, and a version written without its row (a stop
    between the two steps) is simply overwritten on the retry. Spark does all
    reading and writing, so the folder can lie on any file system.
    """

    def __init__(self, spark: SparkSession, root: str, posts: DataFrame | None = None):
        """With ``posts``, each version also holds the topic view, kept current from the slice's changes alone."""
        self.spark = spark
        self.root = root
        self.posts = posts

    def entries(self) -> dict[str, int]:
        """The version that each applied slice made."""
        applied = read_if_there(self.spark, f"{self.root}/slices", "slice string, version int")
        return {} if applied is None else {row["slice"]: row["version"] for row in applied.collect()}

    def current(self) -> DataFrame | None:
        entries = self.entries()
        return self.spark.read.parquet(f"{self.root}/v{max(entries.values())}") if entries else None

    def topic_view(self) -> DataFrame | None:
        """The topic view of the current version."""
        entries = self.entries()
        return self.spark.read.parquet(f"{self.root}/view{max(entries.values())}") if entries else None

    def _not_applied(self, clicks: DataFrame, entries: dict[str, int]) -> DataFrame:
        """The clicks that no version holds; of the ids stored, only those as late as the slice are read."""
        if not entries:
            return clicks
        first = clicks.agg(F.min("ts")).first()[0]
        applied = self.spark.read.parquet(*(f"{self.root}/clicks{version}" for version in sorted(entries.values())))
        return clicks.join(applied.filter(F.col("ts") >= F.lit(first)).select("event_id"), "event_id", "left_anti")

    def apply(self, name: str, clicks: DataFrame) -> bool:
        """Apply a slice of replayable clicks; False when it was applied before."""
        entries = self.entries()
        if name in entries:
            return False
        version = max(entries.values(), default=-1) + 1
        stored = self.current()
        clicks = stage(self._not_applied(clicks, entries))
        replayed = toggles.replay_clicks(clicks, jobs.SITE, initial_state=stored)
        merged = (toggles.merge_state(stored, replayed, jobs.SITE) if stored is not None
                  else toggles.final_state(replayed, jobs.SITE))
        write_table(merged, f"{self.root}/v{version}")
        if self.posts is not None:
            view = (toggles.topic_view_of_state(merged, self.posts, jobs.SITE) if stored is None else
                    toggles.refresh_topic_view(self.topic_view(), replayed, self.posts, jobs.SITE))
            write_table(view, f"{self.root}/view{version}")
        write_table(clicks.select("event_id", "ts").sort("ts"), f"{self.root}/clicks{version}")
        (self.spark.createDataFrame([(name, version)], "slice string, version int").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/slices"))
        return True


def sync_likes(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Reconcile likes and write every changed table plus the before/after report."""
    s = ForumStore(spark, tables_dir)
    result = sync.sync_tables(s, jobs.SITE, checkpoint=stage)
    report = sync.sync_report(s, result)
    return write_tables({
        "post_actions": result.post_actions, "user_actions": result.user_actions, "posts": result.posts,
        "topics": result.topics, "users": result.users, "given_daily_likes": result.given_daily_likes,
        "topic_users": result.topic_users, "report": report}, out_dir)


def topic_post_view(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write the topic view so that each file holds whole topics.

    Rows are ranged and sorted by ``topic_id``: the statistics in the file footers
    lead a topic page to the one file that holds its topic, and the number of
    tasks and files grows with the data.
    """
    view = jobs.topic_post_view(spark, tables_dir)
    return write_table(view.repartitionByRange("topic_id").sortWithinPartitions("topic_id", "post_id"), out_dir)


def export_feed_json(spark: SparkSession, tables_dir: str, out_dir: str) -> str:
    """Write one JSON feed record per line."""
    return write_json_lines(jobs.export_feed_json(spark, tables_dir), out_dir)


def grant_first_reaction_badges(spark: SparkSession, tables_dir: str, grants_dir: str,
                                post_batch: DataFrame | None = None) -> DataFrame:
    """Grant the first-reaction badge and append the grants to ``grants_dir``.

    Members already holding the badge in ``grants_dir`` are skipped, so a
    member is granted at most once however often the job runs.
    """
    s = ForumStore(spark, tables_dir)
    eligible = feeds.badge_eligible_posts(s.posts, s.topics, s.categories)
    posts = eligible if post_batch is None else eligible.join(post_batch.select("post_id"), "post_id", "left_semi")
    holders = read_if_there(spark, grants_dir, "user_id long")
    grants = stage(feeds.first_reaction_badge(s.reaction_users, posts, holders))
    grants.write.mode("append").parquet(grants_dir)
    return grants


def write_maintenance(result: maintenance.ReactionTables, out_dir: str) -> dict[str, str]:
    return write_tables({"reactions": result.reactions, "reaction_users": result.reaction_users}, out_dir)


def purge_user_reactions(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    s = ForumStore(spark, tables_dir)
    return write_maintenance(maintenance.purge_user_reactions(s.users, s.reactions, s.reaction_users), out_dir)


def reset_main_reaction_rows(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    s = ForumStore(spark, tables_dir)
    return write_maintenance(maintenance.reset_main_reaction_rows(s.reactions, s.reaction_users, jobs.SITE), out_dir)


def merge_reaction_alias(spark: SparkSession, tables_dir: str, out_dir: str,
                         aliases: dict[str, str] | None = None) -> dict[str, str]:
    s = ForumStore(spark, tables_dir)
    result = maintenance.merge_reaction_alias(s.reactions, s.reaction_users,
                                              aliases or maintenance.DEFAULT_ALIASES)
    return write_maintenance(result, out_dir)


def repair_reaction_store(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the repaired reaction tables, and the dropped reaction users with their reason to ``quarantine``."""
    s = ForumStore(spark, tables_dir)
    result = maintenance.repair_reaction_store(s.users, s.reactions, s.reaction_users)
    return write_tables({"reactions": result.reactions, "reaction_users": result.reaction_users,
                         "quarantine": result.dropped}, out_dir)


def copy_reactions_on_move(spark: SparkSession, tables_dir: str, moves: DataFrame, out_dir: str) -> dict[str, str]:
    s = ForumStore(spark, tables_dir)
    return write_maintenance(maintenance.copy_reactions_on_move(s.reactions, s.reaction_users, moves), out_dir)


def daily_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write the wide and long daily reports."""
    return write_tables({"wide": jobs.daily_reaction_report(spark, tables_dir),
                         "long": jobs.daily_reaction_report_long(spark, tables_dir)}, out_dir)


__all__ = ["ingest_click_files", "apply_toggle_log", "StateStore", "sync_likes", "topic_post_view",
           "export_feed_json", "grant_first_reaction_badges", "purge_user_reactions", "reset_main_reaction_rows",
           "merge_reaction_alias", "copy_reactions_on_move", "daily_reports"]
