"""Preparing a text corpus for training: each stage takes the documents that the one before kept.

``STAGES`` lists the stages in order as ``(name, function)``. A function takes the
session, the documents and the folder of the other tables, and returns
documents with the same columns; a document that the mix takes twice is there
twice. Documents need ``doc_id``, ``text``, ``lang`` and ``source``; any other
column stays as it is, whatever its name. Nulls may stand anywhere, and an
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emojitally.llm import contamination, fingerprints, languages, lines, mixing
from emojitally.llm.jobs import read_table
from emojitally.session import stage

READ = ("doc_id", "text", "lang", "source")


def with_own_columns_aside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator while all columns but those of ``READ`` bear names that it cannot use itself."""
    names = {name: name if name in READ else f"own column {number}" for number, name in enumerate(docs.columns)}
    done = operator(docs.toDF(*names.values()))
    return done.select(*(F.col(f"`{new}`").alias(name) for name, new in names.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are like none of the languages that the documents name, and texts without letters.

    Null and empty texts go. Where no document names its language, nothing can be known and all go.
    """
    model = languages.learn_languages(docs)
    return with_own_columns_aside(docs, lambda own: languages.identify_languages(own, model).filter("not rejected"))


def cut_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents; every document stays.

    Documents without a source stay whole, and so do those of which nothing would be left: they are
    copies of each other rather than pages with the same menu, and a later stage sees to copies. A column ``n_chars`` is brought up to date, 0 for a null text.
    """
    def cut_lines(own: DataFrame) -> DataFrame:
        cut = lines.remove_boilerplate(own.withColumn("whole text", F.col("text")))
        return cut.withColumn("text", F.when(F.col("text").rlike(r"\S"), F.col("text")).otherwise(F.col("whole text")))

    cut = with_own_columns_aside(docs, cut_lines)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(kind))
    return cut


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    One without an id stays only if no other of its group has one. All texts without words are one group.
    """
    return with_own_columns_aside(docs, lambda own: fingerprints.keep_one_of_each_group(own, shingle=3, distance=3))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; null and empty texts hold none."""
    key = fingerprints.row_key(docs)  # also finds documents without an id
    found = contamination.benchmark_passages(docs.select(key.alias("doc_id"), "text"),
                                             read_table(spark, sf_dir, "benchmark"))
    leaked = stage(found.select(F.col("doc_id").alias("leaked key")).distinct())
    return docs.join(leaked, key == leaked["leaked key"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources stand in the weights wanted; a document taken twice gives two rows.

    Documents without a source are a source of their own. A source without any words gives none.
    """
    mix = mixing.mix_sources(docs, mixing.word_count()).filter("copies > 0")
    return (mix.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .select("row.*"))


STAGES = [
    ("languages", keep_known_languages),
    ("site lines", cut_site_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
