import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from emojitally.llm.lines import remove_boilerplate
from emojitally.llm.mixing import mix_sources, source_targets, word_count

SCHEMA = "doc_id long, text string, source string, site string, keys string, n_lines string"


def test_lines_of_many_pages_go(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        source = rng.choice(["a", "a", "b", None])
        lines = [f"own {i}", *rng.choices(["menu", " menu ", "footer", "", "rare"], weights=[5, 2, 3, 3, 1], k=3)]
        rows.append((i, "\n".join(lines), source))
    rows += [(200, None, "a"), (201, "", "a"), (202, "menu", "tiny"), (5, rows[5][1], rows[5][2]), (300, "menu", None)]
    pages, holding = Counter(source for *_, source in rows), Counter()
    for _, text, source in rows:
        holding.update((source, line) for line in {line.strip(" ") for line in (text or "").split("\n")} if line)
    frame = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], SCHEMA)
    found = remove_boilerplate(frame, ratio=0.3, least_pages=10)
    assert found.columns == ["doc_id", "text", "source", "site", "keys", "n_lines", "n_removed"]
    wanted = []
    for doc_id, text, source in rows:
        lines = [] if text is None else text.split("\n")
        cut = [line for line in lines if source is not None and holding[source, line.strip(" ")] >= 10
               and holding[source, line.strip(" ")] > 0.3 * pages[source]]
        kept = None if text is None else "\n".join(line for line in lines if line not in cut)
        wanted.append((doc_id, kept, source, "clash", "clash", len(lines), len(cut)))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, wanted))
    assert sum(row[-1] for row in wanted) > 40
    assert remove_boilerplate(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_sites_lose_their_menus_too(spark):
    rows = [(i, f"menu\nown {i}\npair {i // 2}", "small") for i in range(5)]
    found = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: text.removeprefix("menu\n") for i, text, _ in rows}


def plain_targets(sizes, weights, share, most):
    """Share out by weight, cut what exceeds the limit, share that out among the others, and so on."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    target, left = {}, share * sum(sizes.values())
    while len(target) < len(sizes):
        open_ = {s: weight[s] for s in sizes if s not in target}
        full = [s for s in open_ if left * weight[s] / sum(open_.values()) > most * sizes[s]]
        if not full:
            return target | {s: left * w / sum(open_.values()) for s, w in open_.items()}
        for source in full:
            target[source] = most * sizes[source]
        left = share * sum(sizes.values()) - sum(target.values())
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "B": 50, "é": 900, None: 10, "z": 0}, {"x": 7}, {"x": 0, "y": 0},
                                   {f"s{i}": 10 ** (i % 5) for i in range(23)}])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(frame, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx(plain_targets(sizes, (5, 2, 1), 1.5, 2.0))


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice([None, "", "w", " a  b\tc "]) if i % 9 == 0 else "w " * int(rng.paretovariate(1.2) * 9),
             rng.choice("aaaaaabbc") if i % 11 else None) for i in range(900)]
    rows += [rows[1]] * 30
    frame = spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], SCHEMA).repartition(7)
    found = mix_sources(frame, word_count()).collect()
    assert len(found) == len(rows)
    taken, longest = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == len((r.row.text or "").split()) and 0 <= r.copies <= 2
        taken[r.row.source, r.source_size, r.target] += r.copies * r.size
        longest[r.row.source] = max(longest[r.row.source], r.size)
    assert len(taken) == 4
    for (source, size, target), words in taken.items():
        assert size == sum(len((text or "").split()) for _, text, s in rows if s == source)
        assert abs(words - target) <= 2 * longest[source]
    again = mix_sources(frame.orderBy(F.desc("doc_id")), word_count()).collect()
    assert sorted((r.row.doc_id, r.copies) for r in again) == sorted((r.row.doc_id, r.copies) for r in found)
    assert mix_sources(spark.createDataFrame([], SCHEMA), word_count()).count() == 0
