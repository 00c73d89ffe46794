"""Exact search for the largest inner products, pruned by length and partial sums.

All vectors are turned by the singular directions of the data, which leaves
inner products as they are but moves most of a vector's length into its first
components. Candidates come in blocks of falling length. A block or vector too
short to reach a query's k-th best score so far is passed over. For the others
the first components are multiplied, and by Cauchy-Schwarz the rest adds at
most the product of the remaining lengths. Only pairs whose bound still reaches
the k-th best score are computed exactly, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emojitally.functions.workers import ship_package_by_value
from emojitally.session import stage

_FOUND = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def singular_directions(vectors: DataFrame, sample: int = 5000) -> np.ndarray:
    """An orthogonal matrix that turns vectors so that the first components carry most.

    It is fitted on at most ``sample`` vectors, chosen by a hash of the id; any
    orthogonal matrix gives right results, a fitting one prunes more.
    """
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()["vector"]
    width = max(1, vectors.agg(F.max(F.size("vector"))).first()[0] or 0)
    matrix = _matrix(rows, width).astype(float)
    return np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def _lengths_after(turned: np.ndarray, cuts: list[int]) -> list[np.ndarray]:
    """For each cut, the length of what is left of each vector from there on."""
    return [np.sqrt((turned[:, cut:] ** 2).sum(1)) for cut in cuts]


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


def search_block(queries: pd.DataFrame, candidates: pd.DataFrame, directions: np.ndarray, k: int,
                 chunk: int = 512) -> pd.DataFrame:
    """The ``k`` best candidates for each query among those that reach its ``least`` score."""
    width = len(directions)
    cuts = sorted({width // 4, width // 2, 3 * width // 4})
    ids, least = queries["vec_id"].to_numpy(), queries["least"].to_numpy(float).copy()
    ours = _matrix(queries["vector"], width)
    turned = ours @ directions
    rest, length = _lengths_after(turned, cuts), _lengths_after(turned, [0])[0]
    candidates = candidates.sort_values("length", ascending=False)
    theirs_ids, theirs = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], width)
    best = pd.DataFrame({"query_id": ids[:0], "vec_id": ids[:0], "score": ids[:0]})
    for at in range(0, len(theirs), chunk):
        block, block_ids = theirs[at:at + chunk], theirs_ids[at:at + chunk]
        other = block @ directions
        other_length = _lengths_after(other, [0])[0]
        slack = 1e-9 * length.max(initial=0) * other_length.max() + 1e-6
        able = np.flatnonzero(length * other_length[0] + slack >= least)
        if not len(able):
            break  # all that follow are shorter still
        sums, alive, start = np.zeros((len(able), len(block))), None, 0
        for cut, own_rest, other_rest in zip(cuts, rest, _lengths_after(other, cuts), strict=True):
            sums += turned[able, start:cut] @ other[:, start:cut].T
            alive = sums + own_rest[able, None] * other_rest + slack >= least[able, None]
            start = cut
            if not alive.any():
                break
        left, right = np.nonzero(alive)
        left = able[left]
        keep = ids[left] != block_ids[right]
        left, right = left[keep], right[keep]
        score = np.einsum("ij,ij->i", ours[left], block[right])
        best = _best(pd.concat([best, pd.DataFrame({"query_id": ids[left], "vec_id": block_ids[right],
                                                    "score": score})[score >= least[left]]]), k)
        full = best.groupby("query_id")["score"].agg(["size", "min"])
        full = full[full["size"] == k]["min"]
        least = np.maximum(least, pd.Series(ids).map(full).fillna(-np.inf).to_numpy())
    return best


def _in_blocks(frame: DataFrame, size: int, *order: Column | str) -> DataFrame:
    """Sort the rows and number their ``block``: ``size`` rows each, however Spark has dealt them."""
    ordered = stage(frame.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)  # above these bits the number holds the partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each partition
    parts = (ordered.groupBy(part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    place = F.col("before") + F.col("at") - F.col("first")
    return stage(ordered.join(F.broadcast(parts), part == F.col("part"))
                 .select(*frame.columns, F.floor(place / size).alias("block")))


def _steps(length: Column) -> Column:
    """Lengths on a coarse scale, from 0 for length 0."""
    return F.floor(F.log2(length + 1) * 8).cast("int")


def _needed_pairs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """``block, other``: pairs of a block of queries and a block of candidates that can hold a good enough score.

    By Cauchy-Schwarz a query needs candidates of length ``least / length`` or more. Blocks
    are matched on steps of length, so no block of queries meets candidates that are all too short.
    """
    need = F.when((F.col("length") > 0) & (F.col("least") > 0), F.col("least") / F.col("length") * (1 - 1e-9))
    needs = queries.groupBy("block").agg(F.min(F.coalesce(need, F.lit(0.0))).alias("need"))
    longest = candidates.groupBy(F.col("block").alias("other")).agg(F.max("length").alias("longest"))
    top = longest.agg(F.max(_steps(F.col("longest")))).first()[0] or 0
    steps = F.sequence(F.least(_steps(F.col("need")), F.lit(top)), F.lit(top))
    return (needs.withColumn("step", F.explode(steps)).join(longest.withColumn("step", _steps(F.col("longest"))), "step")
            .filter("longest >= need").select("block", "other"))


def _search(queries: DataFrame, candidates: DataFrame, directions: np.ndarray, k: int) -> DataFrame:
    """Compare the blocks of queries with the blocks of candidates they need, each pair in one task."""
    ship_package_by_value()
    pairs = stage(_needed_pairs(queries, candidates))
    ours = queries.join(pairs, "block").select("block", "other", "vec_id", "vector", "least")
    theirs = candidates.withColumnRenamed("block", "other").join(pairs, "other")
    return (ours.groupBy("block", "other").cogroup(theirs.groupBy("block", "other"))
            .applyInPandas(lambda ours, theirs: search_block(ours, theirs, directions, k), _FOUND))


def largest_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` other vectors with the largest inner products.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers small
    enough for scores of 64 bits. Equal scores go by the smaller id; queries get
    fewer rows if there are fewer others. Rows with a null id or vector take no
    part, and repeated rows count once; a query is never its own neighbour.
    Shorter vectors count as filled up with zeros. Other columns are ignored.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    ordered = _in_blocks(vectors.filter("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
                         .withColumn("length", length).withColumn("is_query", is_query), block, F.desc("length"), "vec_id")
    directions = singular_directions(ordered)
    candidates = ordered.drop("is_query")
    queries = ordered.filter("is_query").select("vec_id", "vector", "length")
    parts = max(1, -(-queries.count() // block))
    queries = stage(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(parts))))
    # The longest vectors come first; the scores they reach prune all other blocks.
    head = candidates.filter("block = 0")
    first = stage(_search(queries.withColumn("least", F.lit(float("-inf"))), head, directions, k))
    reached = (first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("least"),
                                                                   F.count("*").alias("n")).filter(F.col("n") == k))
    # Queries that need candidates of like length share a block, so that blocks need as few others as possible.
    least = F.coalesce(F.col("least").cast("double"), F.lit(float("-inf")))
    again = _in_blocks(queries.drop("block").join(reached.drop("n"), "vec_id", "left").withColumn("least", least), block,
                       F.col("least") / F.greatest("length", F.lit(1.0)), "vec_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(_search(again, candidates.filter("block > 0"), directions, k))
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
