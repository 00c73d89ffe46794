"""Near-duplicate texts by fingerprints of their word sequences.

A fingerprint has 64 bits; each says how most shingles of a text (runs of a few
words) hash at that place, so similar texts differ in few bits. Texts link when
at most ``distance`` bits differ.

To find links without comparing all fingerprints, each is cut into just so many
segments that one of them differs by one bit or none. Every segment is indexed
once for each of its bits, with that bit left out: two segments that differ in
one bit agree in the variant without it. Fingerprints that share a variant are
compared in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.llm.components import smallest_reachable
from emojitally.llm.words import map_texts
from emojitally.session import stage

BITS = 64
_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_TO_LOWER = bytes.maketrans(_UPPER, _LOWER)
_PLACES = np.arange(BITS, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bits set in over half of the XXH64 hashes (seed 42) of the text's shingles; 0 for no words."""
    words = (text or "").encode().translate(_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    size = min(shingle, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    step = 1 << 16  # bounds the memory for very long texts
    stops = (ends[size - 1:] - 1).tolist()
    for at in range(0, len(starts), step):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[at:at + step], stops[at:at + step],
                                                                    strict=True)], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int64)
    return int((np.uint64(1) << _PLACES[counts * 2 > len(starts)]).sum(dtype=np.uint64))


def _fingerprints(shingle: int):
    def run(batch: pa.RecordBatch) -> dict:
        found = np.array([fingerprint(text, shingle) for text in batch.column("text").to_pylist()], np.uint64)
        return {"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                "bits": pa.array(found.view(np.int64))}

    return run


def row_key(documents: DataFrame) -> F.Column:
    """Tells rows apart by id and text, also where the id is null or repeated."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def text_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, row_key, bits``: the fingerprint of every text as a signed 64-bit number."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_texts(documents.select("doc_id", row_key(documents).alias("row_key"), "text"), _fingerprints(shingle),
                     f"doc_id {kind}, row_key long, bits long")


def _variants(fingerprints: DataFrame, distance: int) -> DataFrame:
    """One row for each fingerprint, segment and left-out bit."""
    segments = (distance + 2) // 2  # with fewer, every segment could differ by two bits
    edges = [BITS * i // segments for i in range(segments + 1)]
    bits, keys = F.col("bits"), []
    for number, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        mask = (1 << high) - (1 << low)
        for place in range(low, high):
            kept = mask & ~(1 << place)
            kept -= (kept >> 63) << 64  # as a signed number
            keys.append(F.xxhash64(bits.bitwiseAND(F.lit(kept)), F.lit(number * BITS + place)))
    return fingerprints.select("bits", F.explode(F.array(*keys)).alias("variant"))


def _close_pairs(distance: int):
    """Links that connect all members of a list that are connected by close pairs, as few as possible."""
    def links(batches):
        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                bits = np.unique(np.asarray(members.values)).view(np.uint64)
                label = np.arange(len(bits))
                for i in range(1, len(bits)):
                    near = np.flatnonzero(np.bitwise_count(bits[:i] ^ bits[i]) <= distance)
                    groups = np.unique(label[near])
                    if len(groups):
                        _, first = np.unique(label[near], return_index=True)
                        left += [bits[i]] * len(groups)
                        right += bits[near[first]].tolist()
                        label[np.isin(label, groups)] = groups[0]
                        label[i] = groups[0]
            yield pa.RecordBatch.from_pydict({"u": pa.array(np.array(left, np.uint64).view(np.int64)),
                                              "v": pa.array(np.array(right, np.uint64).view(np.int64))})

    return links


def close_fingerprints(fingerprints: DataFrame, distance: int = 3, block: int = 256) -> DataFrame:
    """Links ``u, v`` between distinct fingerprints that connect all those within ``distance`` bits.

    Members of a variant are dealt to blocks of about ``block``, and each pair
    of blocks is compared in one place, so that a variant which very many
    share neither fills one task nor loses a link.
    """
    # Few bytes grow to many rows here, so the number of tasks must not follow the bytes.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _variants(fingerprints.select("bits").distinct().repartition(tasks), distance)
    # Spark takes these many rows for as few bytes as the fingerprints have, and would send them all through the driver.
    shared = variants.groupBy("variant").agg(F.count("*").alias("n")).filter("n > 1").hint("merge")
    parts = F.ceil(F.col("n") / block).cast("int")
    own = F.pmod(F.xxhash64("bits"), "parts").cast("int")
    members = (variants.join(shared, "variant").withColumn("parts", parts).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .groupBy("variant", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
               .agg(F.collect_list("bits").alias("members")).filter(F.size("members") > 1))
    return members.select("members").mapInArrow(_close_pairs(distance), "u long, v long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id, row_key, bits, group, component_id`` for every row: the smallest id that links reach from it.

    Null and empty texts have fingerprint 0 and link like any other. A row
    without an id takes part; ``component_id`` is null where a whole group
    has none, while ``group`` always names it. Repeated rows stay repeated. Other
    columns are ignored.
    """
    found = stage(text_fingerprints(documents, shingle))
    smallest = found.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    group = smallest_reachable(close_fingerprints(smallest, distance))
    # These tables grow with the documents. Merging joins keep them out of the driver's memory.
    named = stage(smallest.join(group.withColumnsRenamed({"u": "bits", "v": "centre"}).hint("merge"), "bits", "left")
                  .withColumn("centre", F.coalesce("centre", "bits")))
    whole = named.groupBy("centre").agg(F.min("least_id").alias("component_id"))
    return (found.join(named.join(whole.hint("merge"), "centre").hint("merge"), "bits")
            .select("doc_id", "row_key", "bits", F.col("centre").alias("group"), "component_id"))


def keep_one_of_each_group(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the smallest id stays (null last)."""
    groups = stage(near_duplicate_groups(documents, shingle, distance))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))
    kept = groups.groupBy("group").agg(first.alias("first")).select(F.col("first.row_key").alias("kept_key"))
    repeated = groups.groupBy("row_key").agg(F.count("*").alias("n")).filter("n > 1")
    kept = stage(kept.join(repeated.hint("merge"), F.col("kept_key") == F.col("row_key"), "left")
                 .select("kept_key", F.col("n").isNotNull().alias("is_repeated")))
    once, often = (documents.join(kept.filter(F.col("is_repeated") == flag).hint("merge"),
                                  row_key(documents) == F.col("kept_key"), "left_semi") for flag in (False, True))
    return once.unionByName(often.dropDuplicates(["doc_id", "text"]))


def unsigned_hex(bits: str) -> F.Column:
    """A signed 64-bit number as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")
