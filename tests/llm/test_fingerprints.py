import random

from pyspark.sql import functions as F

from emojitally.llm.components import _large_star, _small_star, smallest_reachable
from emojitally.llm.fingerprints import (close_fingerprints, fingerprint, keep_one_of_each_group,
                                         near_duplicate_groups, unsigned_hex)

SCHEMA = "doc_id long, text string, bits string, n int"


def plain_components(fingerprints, distance):
    """Smallest id per group by comparing every pair."""
    parent = list(range(len(fingerprints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(fingerprints):
        for j in range(i):
            if (a ^ fingerprints[j][1]).bit_count() <= distance:
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc_id, _) in enumerate(fingerprints):
        groups.setdefault(root(i), []).append(doc_id)
    return sorted((doc_id, min((x for x in groups[root(i)] if x is not None), default=None))
                  for i, (doc_id, _) in enumerate(fingerprints) if doc_id is not None)


def test_fingerprint_counts_the_bits_of_shingle_hashes(spark):
    texts = ["One two three four  five\tsix", "a b", "ÉTÉ Été x", " \n", "same same same same"]
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [row.h for row in spark.createDataFrame([(s,) for s in shingles], "s string")
                  .select(F.xxhash64("s").alias("h")).collect()] if shingles else []
        wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == wanted
    assert fingerprint(None) == 0


def test_groups_match_comparing_every_pair(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([0, 1, 2, 40, 300, 300]))]
        rows.append((i * 3, " ".join(text)))
        for copy in range(rng.choice([0, 0, 4])):  # made-up near copies: one word replaced
            if text:
                text = [*text[:-1], rng.choice(words)]
            rows.append((1000 + i * 10 + copy, " ".join(text).upper()))
    rows += [(5000, None), (5001, None), (5001, None), (None, rows[3][1]), (None, "only here"), (7000, "x " * 50_000)]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], SCHEMA)
    found = near_duplicate_groups(frame).collect()
    assert len(found) == len(rows)
    wanted = plain_components([(doc_id, fingerprint(text)) for doc_id, text in rows], 3)
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == wanted
    assert len({c for _, c in wanted}) < len(rows) - 10


def test_blocks_of_a_crowded_variant_lose_no_link(spark):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    numbers = {base}
    while len(numbers) < 300:
        numbers.add(rng.choice(sorted(numbers)) ^ sum(1 << b for b in rng.sample(range(64), rng.choice([2, 3, 5]))))
    signed = [(n - (n >> 63 << 64),) for n in numbers]
    links = close_fingerprints(spark.createDataFrame(signed, "bits long"), 3, block=8)
    centres = {r.u: r.v for r in smallest_reachable(links).collect()}
    wanted = plain_components([(n, n % 2 ** 64) for n, in signed], 3)
    assert sorted((n, centres.get(n, n)) for n, in signed) == wanted


def test_empty_table_and_hex(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    row = spark.createDataFrame([(-1, 10)], "a long, b long").select(unsigned_hex("a"), unsigned_hex("b")).first()
    assert tuple(row) == ("f" * 16, "0" * 15 + "a")
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (5, 5), (None, 3)], "u long, v long")
    assert {(r.u, r.v) for r in smallest_reachable(chain).collect()} == {(i, 0) for i in range(1, 41)} | {(99, 98)}


def test_shared_variants_are_not_broadcast(spark):
    links = close_fingerprints(spark.range(1000).select(F.xxhash64("id").alias("bits")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_table_of_all_documents_is_broadcast(spark):
    frame = spark.createDataFrame([(i, f"text number {i}", "clash", 1) for i in range(9)], SCHEMA)
    links = spark.range(1, 9).selectExpr("id AS u", "id - 1 AS v")
    for result in near_duplicate_groups(frame), keep_one_of_each_group(frame), _large_star(links), _small_star(links):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
