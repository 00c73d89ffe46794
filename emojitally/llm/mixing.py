"""Mixing sources to target weights by systematic sampling.

Each source gets a target size from its weight. Every document of a source is
then expected equally often: target over source size. The expected copies are
added up along the source, starting at one random offset, and a document is
taken once for each whole number that its stretch reaches. Documents lie in
order of size, so long and short ones are taken in proportion and the words
taken come close to the target.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emojitally.session import stage

_PART_BITS = 33  # monotonically_increasing_id holds the partition above these


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` and ``source_size``.

    Sources take the weights in turn, by code point, null last. Targets share
    ``share`` times all sizes by weight, but none exceeds ``most`` times its
    source; what is cut off goes to the others by weight.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (F.row_number().over(order) - 1) % len(weights) + 1))
    # Sources fill up in order of the level (target per weight) at which they are full. The level that
    # serves all others is the first that does not fill the next source.
    ranked = ranked.withColumn("top", most * F.col("source_size")).withColumn("full_at", F.col("top") / F.col("weight"))
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("top").over(earlier), F.lit(0.0)))
             / F.sum("weight").over(later))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least("top", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, size: Column, source: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``row`` (all columns of a document), ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes the document, ``most`` times (rounded
    up) at most. Documents of null source are a source of their own; repeated
    rows are documents of their own. The same input and seed give the same mix.
    """
    columns = [c for c, kind in documents.dtypes if not kind.startswith(("map", "variant"))]
    keys = ["source", "size", "tie"]
    ordered = stage(documents.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"),
                                     F.xxhash64(*columns).alias("tie"))
                    .repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()))
    # Places within a source: partitions follow each other in order, and so do the numbers inside them.
    part = F.shiftright("at", _PART_BITS)
    parts = stage(ordered.groupBy("source", part.alias("part"))
                  .agg(F.min("at").alias("first"), F.count("*").alias("n"), F.sum("size").alias("size")))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(parts.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    places = stage(parts.join(targets, parts["source"].eqNullSafe(targets["source"]))
                   .select(parts["source"].alias("of_source"), "part", F.col("before") - F.col("first"),
                           "source_size", "target").toDF("of_source", "part", "shift", "source_size", "target"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = random.Random(seed).randrange(1 << 20) / (1 << 20)
    place = F.col("at") + F.col("shift")
    return (ordered.join(places, ordered["source"].eqNullSafe(places["of_source"]) & (part == places["part"]))
            .select("row", "size", "source_size", "target",
                    (F.floor(expected * (place + 1) + offset) - F.floor(expected * place + offset)).alias("copies")))
