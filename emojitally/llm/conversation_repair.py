"""Repair of conversations whose turns are empty, repeated, cut off or out of order.

A sound conversation may begin with a system turn; then a user and an assistant
turn follow each other in pairs. Turns can be kept, given the other role or
deleted, and empty turns can be inserted, each at a price. The cheapest repair
is found by depth-first branch and bound over the turns in order:

* a stack holds the repairs begun, in such an order that the edits of the
  first one found read first of all that cost the same;
* a lower bound for the turns still ahead (system turns may stand anywhere in
  it) drops repairs that cannot beat the cheapest whole one found;
* a table keeps the least cost at which each place and state was reached; who
  comes there later and no cheaper is dropped.

An empty stack proves the repair best.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.functions.workers import ship_package_by_value

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order in which equally cheap edits are preferred
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1  # on top for a turn that stays although its end is missing
ROLES = {"u": "user", "a": "assistant"}
# What the last turn of the repair is so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER,
          (USER, "a"): ASSISTANT}
_BLANKS = " \t\n\x0b\x0c\r"


@dataclass
class Turn:
    """What the search has to know of a turn."""

    initial: str
    must_go: bool = False
    cut_off: bool = False


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


def _lower_bounds(turns: list[Turn]) -> list[tuple[int, int]]:
    """For the turns from each place on: the least cost where a user or an assistant turn comes next."""
    user, assistant = 0, COST[INSERT]
    bounds = [(user, assistant)]
    for turn in reversed(turns):
        ways = [COST[DELETE] + user], [COST[DELETE] + assistant]
        if not turn.must_go:
            price = CUT_OFF * turn.cut_off
            ways[0].append(price + (user if turn.initial == "s" else
                                    assistant + COST[KEEP if turn.initial == "u" else REROLE]))
            ways[0].append(price + assistant + COST[REROLE])
            ways[1].append(price + user + COST[KEEP if turn.initial == "a" else REROLE])
        user, assistant = min(ways[0]), min(ways[1])
        user, assistant = min(user, assistant + COST[INSERT]), min(assistant, user + COST[INSERT])
        bounds.append((user, assistant))
    return bounds[::-1]


def _edits(turn: Turn | None, state: int) -> list[tuple[str, int, int, int]]:
    """What can be done next: the edit, its cost, the turns it uses up and the state it leads to."""
    new = _AFTER[state, _next_role(state)]
    found = [(INSERT, COST[INSERT], 0, new)]
    if turn:
        found.insert(0, (DELETE, COST[DELETE], 1, state))
        if not turn.must_go:
            price = CUT_OFF * turn.cut_off
            if (state, turn.initial) in _AFTER:
                found.append((KEEP, price, 1, _AFTER[state, turn.initial]))
            found.append((REROLE, price + COST[REROLE], 1, new))
    return found


def cheapest_repair(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its edits in order; of equally cheap ones, those that sort first."""
    bounds = _lower_bounds(turns)
    # Deleting the system turns that the bound left in place makes a whole repair, so none dearer is of interest.
    most = bounds[0][0] + COST[DELETE] * sum(turn.initial == "s" for turn in turns)
    best, edits, least = (most, ""), [], {}
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        place, state, cost, depth, edit = stack.pop()
        if cost + bounds[place][state == USER] > most or cost >= least.get((place, state), math.inf):
            continue
        least[place, state] = cost
        edits[max(0, depth - 1):] = edit
        if place == len(turns) and state in (NOTHING, ASSISTANT):
            best, most = (cost, "".join(edits)), cost - 1
            continue
        for letter, price, used, after in reversed(_edits(turns[place] if place < len(turns) else None, state)):
            stack.append((place + used, after, cost + price, depth + 1, letter))
    return best


def _repaired(turns: list[Turn], edits: str) -> list[dict]:
    """The turns after the edits: the number of the turn each comes from and its new role, if any."""
    found, place, state = [], 0, NOTHING
    for edit in edits:
        if edit != DELETE:
            initial = turns[place].initial if edit == KEEP else _next_role(state)
            state = _AFTER[state, initial]
            found.append({"origin": None if edit == INSERT else place, "role": None if edit == KEEP else ROLES[initial]})
        place += edit != INSERT
    return found


def _examine(rows: list[dict]) -> dict:
    """Faults of one conversation and its cheapest repair."""
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        fault = ("blank" if row["blank"] else "duplicate" if row["key"] in seen else
                 "truncated" if row["cut_off"] else None)
        seen.add(row["key"])
        turns.append(Turn(row["initial"], fault in ("blank", "duplicate"), fault == "truncated"))
        if fault:
            counts[fault] += 1
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, edits = cheapest_repair(turns)
    return {**counts, "illegal": illegal, "cost": cost, "audit": edits, "plan": _repaired(turns, edits)}


_FOUND = ("struct<blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string, "
          "plan: array<struct<origin: int, role: string>>>")
_ARROW = pa.struct([*((name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()),
                    ("plan", pa.list_(pa.struct([("origin", pa.int32()), ("role", pa.string())])))])


def _examine_all(conversations: pa.Array) -> pa.Array:
    return pa.array([_examine(rows.as_py()) for rows in conversations], _ARROW)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` with its faults, the cheapest repair and the ``repaired`` turns.

    * ``gaps``: numbers missing between the smallest and the largest ``turn``.
    * ``blank``, ``duplicate``, ``truncated``: turns without text, with role and text of an earlier turn, and
      without a mark at their end that ends a sentence. Only a turn's first fault counts.
    * ``illegal``: neighbours whose roles cannot follow each other.
    * ``cost`` and ``audit``: what the repair costs, and the first letters of its edits (delete, insert, keep, rerole).
    * ``repaired``: an array of ``role`` and ``text``.

    Turns are in order of ``turn``, null first, then by role and text. A null
    text is blank, a null role fits nowhere, rows without ``conv_id`` are one
    conversation, and other columns are ignored. Python sees no texts, only
    the marks and a digest of each turn.
    """
    ship_package_by_value()
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    trimmed = F.rtrim(text, F.lit(_BLANKS))
    marks = F.struct(F.left(role, F.lit(1)).alias("initial"), (trimmed == "").alias("blank"),
                     (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut_off"),
                     F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("key"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), marks.alias("marks"))
    whole = (conversations.select("conv_id", turn.alias("t")).groupBy("conv_id")
             .agg(F.array_sort(F.collect_list("t")).alias("turns"),
                  (F.max("t.turn") - F.min("t.turn") + 1).alias("span")))
    numbers = F.size(F.array_distinct(F.array_compact(F.col("turns.turn"))))
    examine = F.arrow_udf(_examine_all, _FOUND)
    found = whole.select("conv_id", F.coalesce(F.col("span") - numbers, F.lit(0)).cast("long").alias("gaps"), "turns",
                         examine(F.col("turns.marks")).alias("found"))

    def repaired(step):
        origin = F.get("turns", step["origin"])
        return F.struct(F.coalesce(step["role"], origin["role"]).alias("role"),
                        F.coalesce(origin["text"], F.lit("")).alias("text"))

    return found.select("conv_id", "gaps", *(f"found.{name}" for name in ("blank", "duplicate", "truncated", "illegal",
                                                                         "cost", "audit")),
                        F.transform("found.plan", repaired).alias("repaired"))


def digest_of_turns(turns: str = "repaired") -> F.Column:
    """SHA-256 of an array of turns, each as ``role:text``, with line breaks between them."""
    return F.sha2(F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n"), 256)
