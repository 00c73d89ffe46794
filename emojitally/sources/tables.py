"""Typed scans of the forum tables.

Every table is read with an explicit schema so that a file written with
32-bit ids, or with columns in another order, still loads as the documented
types. Only the columns a query touches reach the plan; Catalyst prunes the
rest at the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B, TS, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "reactions": _schema(
        ("id", L), ("post_id", L), ("reaction_type", I), ("reaction_value", S),
        ("reaction_users_count", L), ("created_at", TS), ("updated_at", TS)),
    "reaction_users": _schema(
        ("id", L), ("reaction_id", L), ("user_id", L), ("post_id", L),
        ("created_at", TS), ("updated_at", TS)),
    "post_actions": _schema(
        ("id", L), ("post_id", L), ("user_id", L), ("post_action_type_id", I),
        ("created_at", TS), ("updated_at", TS), ("deleted_at", TS), ("deleted_by_id", L)),
    "user_actions": _schema(
        ("id", L), ("action_type", S), ("user_id", L), ("acting_user_id", L),
        ("target_post_id", L), ("target_topic_id", L), ("created_at", TS), ("updated_at", TS)),
    "posts": _schema(
        ("id", L), ("topic_id", L), ("user_id", L), ("post_number", I), ("post_type", S),
        ("like_count", L), ("excerpt", S), ("created_at", TS), ("deleted_at", TS)),
    "topics": _schema(
        ("id", L), ("category_id", L), ("title", S), ("is_private", B), ("like_count", L),
        ("created_at", TS), ("deleted_at", TS)),
    "categories": _schema(
        ("id", L), ("name", S), ("slug", S), ("parent_category_id", L), ("read_restricted", B)),
    "users": _schema(
        ("id", L), ("username", S), ("name", S), ("avatar_template", S),
        ("like_notification_frequency", S), ("sees_whispers", B),
        ("category_grants", T.ArrayType(L)), ("muted_user_ids", T.ArrayType(L)),
        ("likes_given", L), ("likes_received", L), ("created_at", TS), ("deleted_at", TS)),
    "given_daily_likes": _schema(("user_id", L), ("given_date", D), ("likes_given", L)),
    "topic_users": _schema(
        ("topic_id", L), ("user_id", L), ("liked", B), ("notification_level", S),
        ("allowed", B), ("last_visited_at", TS)),
    "notifications": _schema(
        ("id", L), ("user_id", L), ("notification_type", I), ("topic_id", L),
        ("post_number", I), ("read", B), ("data", S), ("created_at", TS)),
    "reaction_toggles": _schema(
        ("event_id", L), ("ts", TS), ("received_at", TS), ("user_id", L), ("post_id", L),
        ("reaction_value", S), ("client", S)),
    "emoji": _schema(("id", L), ("name", S), ("custom", B)),
    "groups": _schema(("id", L), ("name", S), ("full_name", S)),
    "user_badges": _schema(("id", L), ("badge_id", L), ("user_id", L), ("post_id", L), ("granted_at", TS)),
}

TABLE_NAMES = tuple(SCHEMAS)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """Scan a Parquet table on any file system; None if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a table lies: ``<root>/<name>.parquet`` (file or folder), else ``<root>/<name>``."""
    found = read_if_there(spark, f"{root}/{name}.parquet", SCHEMAS[name])
    return f"{root}/{name}" if found is None else f"{root}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, root, name))


def load_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Typed scans of the named tables (all known tables by default).

    Ids stored as 32-bit integers are read as 64-bit, because the declared
    schema widens them at the scan.
    """
    return {name: read_table(spark, root, name) for name in (names or TABLE_NAMES)}


class ForumStore:
    """Lazily scanned forum tables under one root folder.

    ``store.reactions`` etc. return typed DataFrames; each scan is built once per
    store so that a plan which reads a table twice shares the same relation and
    Spark can reuse the exchange.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def override(self, **frames: DataFrame) -> "ForumStore":
        """A copy of this store where some tables are replaced by given DataFrames."""
        other = ForumStore(self.spark, self.root)
        other._cache = dict(self._cache)
        other._cache.update(frames)
        return other
