import hashlib
import random
import re
from collections import Counter

import pytest

from emojitally.llm.substrings import digest_of_kept_text, remove_repeated_passages

SCHEMA = "doc_id long, text string, text_key string, start int"


def plain_removal(rows, window):
    """Kept words of each distinct row, by looking at every window."""
    rows = list(dict.fromkeys(rows)) + [row for row, n in Counter(rows).items() if n > 1]
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(own[i:i + window]) for own in words for i in range(len(own) - window + 1))
    out = {}
    for row, own in zip(rows, words, strict=True):
        covered = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1
                   for j in range(i, i + window)}
        out[row] = (len(own), len(covered), " ".join(w for i, w in enumerate(own) if i not in covered))
    return out


@pytest.mark.parametrize("window", [4, 7, 35])
def test_matches_comparing_every_window(spark, window):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.choice([window - 1, window, 3 * window]))] for _ in range(5)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "é ü x"), (None, "short")]
    for i in range(60):
        words = [f"u{rng.randrange(10 ** 6)}" for _ in range(rng.choice([0, 3, 60]))]
        for _ in range(rng.choice([0, 1, 2])):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(passages)
        rows.append((rng.choice([10 + i, 10 + i, 10, None]), rng.choice([" ", "\n", "  "]).join(words)))
    rows += [rows[-1], rows[-1], (500, "same " * 300), (501, " ".join(passages[0] * 2_000))]
    frame = spark.createDataFrame([(*row, "clash", 7) for row in rows], SCHEMA)
    found = remove_repeated_passages(frame, window).collect()
    wanted = plain_removal(rows, window)
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.n_removed, r.text) for r in found))) == sorted(
        repr((row[0], *wanted[row])) for row in rows)


def test_digest_and_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    frame = spark.createDataFrame([(1, "a  b\nc", "", 0)], SCHEMA)
    row = digest_of_kept_text(remove_repeated_passages(frame)).first()
    assert tuple(row) == (1, 3, 0, hashlib.sha256(b"a b c").hexdigest())
