"""The cheapest repair against a search through all edits. All turns are made up or damaged for the test."""

import hashlib
import heapq
import random
import re

import pytest
from emojitally.llm.conversation_repair import Turn, cheapest_repair, digest_of_turns, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_search(turns):
    """All edits in order of cost, then of their letters; the first sound result is the best."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, roles = heapq.heappop(queue)
        if place == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if (place, roles) in done or len(roles) > 2 * len(turns) + 2:
            continue
        done.add((place, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", place, roles + role))
        if place < len(turns):
            turn = turns[place]
            heapq.heappush(queue, (cost + 3, edits + "D", place + 1, roles))
            if not turn.must_go:
                heapq.heappush(queue, (cost + turn.cut_off, edits + "K", place + 1, roles + turn.initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + turn.cut_off + 2, edits + "R", place + 1, roles + role))


@pytest.mark.parametrize("seed", range(6))
def test_equals_a_search_through_all_edits(seed):
    rng = random.Random(seed)
    for _ in range(60):
        turns = []
        for _ in range(rng.randrange(6)):
            must_go = rng.random() < 0.2
            turns.append(Turn(rng.choice("uuaassx"), must_go, not must_go and rng.random() < 0.3))
        assert cheapest_repair(turns) == plain_search(turns), turns


def test_long_conversations_are_no_harder():
    cost, edits = cheapest_repair([Turn("s"), *[Turn("u"), Turn("a"), Turn("s"), Turn("a", cut_off=True)] * 500])
    assert len(edits.replace("I", "")) == 2001 and cost > 0


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, "assistant", " \t"), (1, 4, "assistant", "Well"),
        (2, None, "user", "A?"), (2, 5, "user", "B!  \n"), (2, 9, None, None),
        (None, 1, "user", "Ü."), (None, 2, "assistant", "Ö.")]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                  "conv_id long, turn long, role string, text string, audit string, cost int")
    found = repair_conversations(frame).select("*", digest_of_turns().alias("sha"))
    got = {r["conv_id"]: r for r in found.collect()}
    one = got[1]
    assert [one[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == \
        [2, 1, 1, 1, 2, 7, "KDDK"]
    assert one["sha"] == sha("user:Hi.\nassistant:Well")
    two = got[2]  # the second of two user turns becomes the answer
    assert [two[c] for c in ("gaps", "blank", "illegal", "cost", "audit")] == [3, 1, 2, 5, "KRD"]
    assert [tuple(t) for t in two["repaired"]] == [("user", "A?"), ("assistant", "B!  \n")]
    assert (got[None]["cost"], got[None]["audit"], got[None]["sha"]) == (0, "KK", sha("user:Ü.\nassistant:Ö."))


def test_no_rows_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(frame).count() == 0
