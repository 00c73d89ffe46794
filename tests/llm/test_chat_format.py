"""Chat examples: an exact round trip, and each example against plain string building. All turns are made up."""

import hashlib
import random

from emojitally.llm.chat_format import digest_of_examples, reply_examples
from pyspark.sql import functions as F

SCHEMA = "conv_id long, turn long, role string, text string, extra string, size int"
PIECES = ["<turn>", "</turn>", "<says>", "<\\turn>", "<\\\\/turn>", "\\", "<", "hi", " ", "\n", "é", "$1", "🙂", ""]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up(seed=1, conversations=40):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randrange(1, 9)):
            text = None if rng.random() < 0.05 else "".join(rng.choices(PIECES, k=rng.randrange(6)))
            role = rng.choice(["user", "assistant", "assistant", "system", "<says>x\n", None])
            rows.append((conv or None, turn if rng.random() < 0.9 else None, role, text, "x", 3))
    return rows + rows[:5]


def in_order(rows):
    found = {}
    for conv, turn, role, text, *_ in rows:
        found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [(role, text) for *_, role, text in sorted(turns)] for conv, turns in found.items()}


def test_every_turn_and_reply_can_be_read_back(spark):
    rows = made_up()
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r["conv_id"]: r for r in digest_of_examples(reply_examples(frame)).collect()}
    want = in_order(rows)
    assert set(got) == set(want)
    for conv, turns in want.items():
        replies = "".join(text for role, text in turns if role == "assistant")
        row = got[conv]
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(replies), sha(replies))


def test_an_example_ends_with_its_reply(spark):
    turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello"), (1, 3, "user", "Bye"),
             (1, 4, "assistant", "</turn>"), (1, 5, "user", "?")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    first, second, rest = reply_examples(frame).orderBy("turns").collect()
    assert first["text"] == ("<turn>system<says>Be brief.</turn>\n<turn>user<says>Hi</turn>\n"
                             "<turn>assistant<says>Hello</turn>\n")
    assert first["text"][first["loss_from"]:][:first["loss_chars"]] == "Hello"
    assert second["text"].startswith(first["text"]) and second["turns"] == 5
    assert second["text"][second["loss_from"]:][:second["loss_chars"]] == "<\\/turn>"
    assert (rest["loss_from"], rest["loss_chars"], rest["is_whole"]) == (None, None, True)


def test_no_rows_no_examples(spark):
    assert digest_of_examples(reply_examples(spark.createDataFrame([], SCHEMA))).count() == 0


def test_runs_without_python_workers(spark):
    frame = spark.range(3).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"),
                                  F.lit("a").alias("text"))
    plan = digest_of_examples(reply_examples(frame))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
