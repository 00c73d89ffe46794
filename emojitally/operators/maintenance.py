"""Bulk repairs of the reaction tables and an integrity audit.

Each repair returns new versions of ``reactions`` and ``reaction_users``
instead of updating rows in place; counters are recomputed from the rows that
remain, so a repair never leaves a stale counter behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emojitally.config import DEFAULT_SETTINGS, ReactionSettings
from emojitally.functions.columns import in_values, is_live_like
from emojitally.session import stage

REACTION_COLUMNS = ("id", "post_id", "reaction_type", "reaction_value", "reaction_users_count",
                    "created_at", "updated_at")
REACTION_USER_COLUMNS = ("id", "reaction_id", "user_id", "post_id", "created_at", "updated_at")


@dataclass
class ReactionTables:
    """A new version of the two reaction tables plus the operator's report."""

    reactions: DataFrame
    reaction_users: DataFrame
    report: DataFrame


def recount_reactions(reactions: DataFrame, reaction_users: DataFrame) -> DataFrame:
    """Reactions with counters recomputed; a NULL counter with no users stays NULL."""
    n = reaction_users.groupBy(F.col("reaction_id").alias("_rid")).agg(F.count(F.lit(1)).alias("_n"))
    j = reactions.join(n, reactions["id"] == F.col("_rid"), "left")
    count = (F.when(F.col("_n").isNull() & F.col("reaction_users_count").isNull(), F.lit(None).cast("bigint"))
             .otherwise(F.coalesce(F.col("_n"), F.lit(0))))
    return j.withColumn("reaction_users_count", count).drop("_rid", "_n")


def copy_reactions_on_move(reactions: DataFrame, reaction_users: DataFrame, moves: DataFrame) -> ReactionTables:
    """Copy the emoji rows and reaction users of moved first posts to their new posts.

    ``moves`` has ``post_id`` and ``target_post_id``. Copies keep timestamps and
    take new ids above the table's largest id (offset by the source id, so the
    mapping is deterministic). Reaction users whose emoji row is not on the
    moved post are copied with a NULL ``reaction_id``. Originals stay.
    """
    mv = moves.select(F.col("post_id").alias("m_post_id"), "target_post_id").dropDuplicates(["m_post_id"])
    r_base = F.coalesce(reactions.select(F.max("id")).scalar(), F.lit(0))
    ru_base = F.coalesce(reaction_users.select(F.max("id")).scalar(), F.lit(0))
    src = reactions.join(mv, reactions["post_id"] == F.col("m_post_id"), "inner")
    id_map = src.select(F.col("id").alias("old_id"), (r_base + F.col("id")).alias("new_id"),
                        F.col("post_id").alias("map_post_id"))
    new_reactions = src.select((r_base + F.col("id")).alias("id"), F.col("target_post_id").alias("post_id"),
                               "reaction_type", "reaction_value", "reaction_users_count", "created_at", "updated_at")
    ru_src = reaction_users.join(mv, reaction_users["post_id"] == F.col("m_post_id"), "inner")
    ru_copy = (ru_src.join(id_map, (F.col("reaction_id") == F.col("old_id")) & (F.col("post_id") == F.col("map_post_id")),
                           "left")
               .select((ru_base + F.col("id")).alias("id"), F.col("new_id").alias("reaction_id"), "user_id",
                       F.col("target_post_id").alias("post_id"), "created_at", "updated_at"))
    users_of = (ru_src.join(id_map, (F.col("reaction_id") == F.col("old_id")) & (F.col("post_id") == F.col("map_post_id")),
                            "inner")
                .groupBy(F.col("old_id").alias("source_reaction_id"))
                .agg(F.array_sort(F.collect_list("user_id")).alias("user_ids")))
    report = (src.select(F.col("id").alias("source_reaction_id"), "target_post_id", "reaction_type", "reaction_value",
                         "reaction_users_count", "created_at", "updated_at")
              .join(users_of, "source_reaction_id", "left")
              .withColumn("user_ids", F.coalesce(F.col("user_ids"), F.array().cast("array<bigint>"))))
    return ReactionTables(
        reactions=reactions.select(*REACTION_COLUMNS).unionByName(new_reactions),
        reaction_users=reaction_users.select(*REACTION_USER_COLUMNS).unionByName(ru_copy),
        report=report)


def purge_user_reactions(users: DataFrame, reactions: DataFrame, reaction_users: DataFrame) -> ReactionTables:
    """Remove the reactions of deleted members and recount every emoji row."""
    deleted = users.filter(F.col("deleted_at").isNotNull()).select(F.col("id").alias("user_id"))
    kept = reaction_users.join(deleted, "user_id", "left_anti").select(*REACTION_USER_COLUMNS)
    new_reactions = recount_reactions(reactions.select(*REACTION_COLUMNS), kept)
    report = new_reactions.select("id", "post_id", "reaction_value", "reaction_users_count")
    return ReactionTables(new_reactions, kept, report)


def reset_main_reaction_rows(reactions: DataFrame, reaction_users: DataFrame,
                             settings: ReactionSettings = DEFAULT_SETTINGS) -> ReactionTables:
    """Drop the users of main-valued emoji rows that carry a count, and NULL those counts."""
    is_target = (F.col("reaction_value") == settings.main) & F.col("reaction_users_count").isNotNull()
    targets = reactions.filter(is_target).select(F.col("id").alias("reaction_id"))
    removed = (reaction_users.join(targets, "reaction_id", "left_semi")
               .groupBy(F.col("reaction_id").alias("_rid")).agg(F.count(F.lit(1)).alias("_removed")))
    kept = reaction_users.join(targets, "reaction_id", "left_anti").select(*REACTION_USER_COLUMNS)
    flagged = reactions.withColumn("_target", F.coalesce(is_target, F.lit(False)))
    new_reactions = (flagged.join(removed, flagged["id"] == F.col("_rid"), "left")
                     .withColumn("removed_users", F.when(F.col("_target"), F.coalesce(F.col("_removed"), F.lit(0)))
                                 .otherwise(F.lit(0)).cast("bigint"))
                     .withColumn("reaction_users_count",
                                 F.when(F.col("_target"), F.lit(None).cast("bigint"))
                                 .otherwise(F.col("reaction_users_count")))
                     .drop("_rid", "_removed", "_target"))
    report = new_reactions.select("id", "post_id", "reaction_value", "reaction_users_count", "removed_users")
    return ReactionTables(new_reactions.drop("removed_users"), kept, report)


DEFAULT_ALIASES = {"thumbsup": "+1"}


def merge_reaction_alias(reactions: DataFrame, reaction_users: DataFrame,
                         aliases: dict[str, str] | DataFrame = DEFAULT_ALIASES,
                         on_conflict: str = "drop") -> ReactionTables:
    """Rename alias emoji to their canonical name.

    Where the post already has the canonical emoji, ``on_conflict="drop"``
    drops the alias row and its reaction users; ``"merge"`` moves those users
    to the canonical row instead (a member already there is kept once) and
    recounts it. ``aliases`` is a small mapping from the site configuration
    (alias, canonical), so it is broadcast.
    """
    if on_conflict not in ("drop", "merge"):
        raise ValueError("on_conflict must be 'drop' or 'merge'")
    if isinstance(aliases, dict):
        aliases = reactions.sparkSession.createDataFrame(list(aliases.items()), "alias string, canonical string")
    a = F.broadcast(aliases.select("alias", "canonical"))
    tagged = reactions.join(a, reactions["reaction_value"] == F.col("alias"), "left")
    canon = (reactions.groupBy(F.col("post_id").alias("c_post_id"), F.col("reaction_value").alias("c_value"))
             .agg(F.min("id").alias("target_id")))
    conflicts = (tagged.filter(F.col("alias").isNotNull())
                 .join(canon, (F.col("post_id") == F.col("c_post_id")) & (F.col("canonical") == F.col("c_value")),
                       "inner")
                 .select(F.col("id").alias("reaction_id"), "target_id"))
    survivors = (tagged.join(conflicts, tagged["id"] == F.col("reaction_id"), "left_anti")
                 .withColumn("reaction_value", F.coalesce(F.col("canonical"), F.col("reaction_value")))
                 .select(*REACTION_COLUMNS))
    kept_users = reaction_users.join(conflicts, "reaction_id", "left_anti").select(*REACTION_USER_COLUMNS)
    if on_conflict == "merge":
        moved = (reaction_users.join(conflicts, "reaction_id", "inner")
                 .withColumn("reaction_id", F.col("target_id")).select(*REACTION_USER_COLUMNS))
        kept_users = (kept_users.unionByName(moved)
                      .groupBy("reaction_id", "user_id")
                      .agg(F.min_by(F.struct(*REACTION_USER_COLUMNS), F.col("id")).alias("u"))
                      .select("u.*"))
        targets = conflicts.select(F.col("target_id").alias("id")).dropDuplicates()
        recounted = recount_reactions(survivors.join(targets, "id", "left_semi"), kept_users)
        survivors = survivors.join(targets, "id", "left_anti").unionByName(recounted.select(*REACTION_COLUMNS))
    report = survivors.select("id", "post_id", "reaction_value", "reaction_users_count")
    return ReactionTables(survivors, kept_users, report)


@dataclass
class RepairedStore(ReactionTables):
    """Repaired tables, and the reaction users that were dropped, each with its ``reason``."""

    dropped: DataFrame


def repair_reaction_store(users: DataFrame, reactions: DataFrame, reaction_users: DataFrame,
                          aliases: dict[str, str] | DataFrame = DEFAULT_ALIASES) -> RepairedStore:
    """Repair aliases, deleted members, orphans, wrong posts, repeated choices and counters in one run.

    A member keeps one choice per post, the latest. Emoji rows without a post or
    value go; of equal ones the smallest id stays and takes over the others'
    users. A reaction user is dropped for the first reason that holds:
    ``no_member``, ``deleted_member``, ``no_reaction`` (its emoji row does not
    exist or gave way to the emoji it is an alias of), ``incomplete_reaction``
    or ``replaced`` (by a later choice). Repaired tables pass the integrity
    audit, missing likes aside, and a second run changes nothing.
    """
    equal = Window.partitionBy("post_id", "reaction_type", "reaction_value")
    renamed = merge_reaction_alias(reactions, reaction_users, aliases).reactions
    emoji = stage(renamed.withColumn("target_id", F.min("id").over(equal))
                  .withColumn("stored", F.max("reaction_users_count").over(equal)))
    named = emoji.select(F.col("id").alias("r_id"), "target_id", F.col("post_id").alias("r_post_id"), "reaction_value")
    deleted = users.filter("deleted_at is not null").select(F.col("id").alias("d_user_id"))
    reason = (F.when(F.col("user_id").isNull(), "no_member").when(F.col("d_user_id").isNotNull(), "deleted_member")
              .when(F.col("r_id").isNull(), "no_reaction")
              .when(F.col("r_post_id").isNull() | F.col("reaction_value").isNull(), "incomplete_reaction"))
    judged = stage(reaction_users.join(named, F.col("reaction_id") == F.col("r_id"), "left")
                   .join(deleted, F.col("user_id") == F.col("d_user_id"), "left").withColumn("reason", reason))
    newest = Window.partitionBy("user_id", "r_post_id").orderBy(F.desc("created_at"), F.desc("id"))
    ranked = stage(judged.filter("reason is null").withColumn("n", F.row_number().over(newest)))
    kept = ranked.filter("n = 1").withColumn("reaction_id", F.col("target_id")).withColumn("post_id", F.col("r_post_id"))
    columns = [*REACTION_USER_COLUMNS, "reason"]
    dropped = judged.filter("reason is not null").select(*columns).unionByName(
        ranked.filter("n > 1").withColumn("reason", F.lit("replaced")).select(*columns))
    single = (emoji.filter("id = target_id and post_id is not null and reaction_value is not null")
              .withColumn("reaction_users_count", F.col("stored")).select(*REACTION_COLUMNS))
    return RepairedStore(recount_reactions(single, kept), kept.select(*REACTION_USER_COLUMNS),
                         kept.select("id", "user_id", "post_id", "reaction_value", "created_at"), dropped)


def _key(*cols: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def audit_integrity(reactions: DataFrame, reaction_users: DataFrame, post_actions: DataFrame,
                    settings: ReactionSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per finding: duplicates, orphans, post mismatches, stale counters, missing likes."""
    def dup(df: DataFrame, check: str, cols: list[str]) -> DataFrame:
        return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                .select(F.lit(check).alias("check"), _key(*cols).alias("key"), "n"))

    r = reactions.select(F.col("id").alias("r_id"), F.col("post_id").alias("r_post_id"), "reaction_value",
                         "reaction_users_count")
    joined = reaction_users.join(r, F.col("reaction_id") == F.col("r_id"), "left")
    orphan = joined.filter(F.col("r_id").isNull()).select(
        F.lit("orphan_reaction_user").alias("check"), F.col("id").cast("string").alias("key"), F.lit(1).cast("bigint").alias("n"))
    mismatch = joined.filter(F.col("r_id").isNotNull() & ~F.col("post_id").eqNullSafe(F.col("r_post_id"))).select(
        F.lit("post_mismatch").alias("check"), F.col("id").cast("string").alias("key"), F.lit(1).cast("bigint").alias("n"))
    n = reaction_users.groupBy(F.col("reaction_id").alias("_rid")).agg(F.count(F.lit(1)).alias("_n"))
    stale = (reactions.join(n, reactions["id"] == F.col("_rid"), "left")
             .withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
             .filter((F.col("reaction_users_count").isNotNull() & (F.col("reaction_users_count") != F.col("_n")))
                     | (F.col("reaction_users_count").isNull() & (F.col("_n") > 0)))
             .select(F.lit("stale_count").alias("check"), F.col("id").cast("string").alias("key"),
                     F.col("_n").cast("bigint").alias("n")))
    liking = joined.filter(F.col("r_id").isNotNull() & F.col("reaction_value").isNotNull()
                           & (F.col("reaction_value") != settings.main)
                           & ~in_values("reaction_value", settings.excluded_from_like))
    live = post_actions.filter(is_live_like()).select("post_id", "user_id")
    missing = (liking.select("user_id", "post_id").join(live, ["post_id", "user_id"], "left_anti")
               .dropDuplicates()
               .select(F.lit("missing_like").alias("check"), _key("user_id", "post_id").alias("key"),
                       F.lit(1).cast("bigint").alias("n")))
    return (dup(reactions, "duplicate_reaction", ["post_id", "reaction_type", "reaction_value"])
            .unionByName(dup(reaction_users, "duplicate_reaction_user", ["reaction_id", "user_id"]))
            .unionByName(dup(reaction_users, "duplicate_user_post", ["user_id", "post_id"]))
            .unionByName(orphan).unionByName(mismatch).unionByName(stale).unionByName(missing))
