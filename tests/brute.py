"""Plain-Python versions of the folds, used as the expected answers in tests."""

from __future__ import annotations

from datetime import timedelta

MAIN = "heart"
VALID = {"heart", "+1", "laughing", "open_mouth", "clap", "confetti_ball", "hugs"}
COUNTING = VALID - {"-1", MAIN}
DAY = timedelta(days=1)


def replay(clicks, undo=timedelta(minutes=10), main=MAIN, counting=COUNTING, initial=None):
    """clicks: dicts with event_id, ts, user_id, post_id, reaction_value, invalid.

    Returns ({event_id: (outcome, previous, new)}, {(user, post): (value, set_at, event_id)}).
    """
    state = dict(initial or {})
    out = {}
    for c in sorted(clicks, key=lambda c: (c["user_id"], c["post_id"], c["ts"], c["event_id"])):
        k = (c["user_id"], c["post_id"])
        cur = state.get(k)
        prev = cur[0] if cur else None
        v = c["reaction_value"]
        if c["invalid"]:
            out[c["event_id"]] = ("invalid", prev, prev)
        elif cur and c["ts"] - cur[1] >= undo:
            out[c["event_id"]] = ("denied", prev, prev)
        elif cur is None:
            state[k] = (v, c["ts"], c["event_id"])
            out[c["event_id"]] = ("added", None, v)
        elif cur[0] == v:
            del state[k]
            out[c["event_id"]] = ("removed", prev, None)
        elif v == main and (cur[0] == main or cur[0] in counting):
            del state[k]
            out[c["event_id"]] = ("cleared", prev, None)
        else:
            state[k] = (v, c["ts"], c["event_id"])
            out[c["event_id"]] = ("switched", prev, v)
    return out, state


def throttle_daily(rows):
    """rows: dicts with event_id, recipient_id, post_id, ts. Returns kept event ids."""
    kept, last = set(), {}
    for r in sorted(rows, key=lambda r: (r["recipient_id"], r["post_id"], r["ts"], r["event_id"])):
        k = (r["recipient_id"], r["post_id"])
        if k not in last or r["ts"] - last[k] >= DAY:
            last[k] = r["ts"]
            kept.add(r["event_id"])
    return kept


def collapse(rows):
    """rows for 'always' recipients. Returns {event_id: (count, username2)} of final notifications."""
    final, current = {}, {}
    for r in sorted(rows, key=lambda r: (r["recipient_id"], r["post_id"], r["ts"], r["event_id"])):
        k = (r["recipient_id"], r["post_id"])
        cur = current.get(k)
        if cur is not None and r["ts"] - cur["ts"] < DAY:
            del final[cur["event_id"]]
            note = {"event_id": r["event_id"], "ts": r["ts"], "count": cur["count"] + 1,
                    "u": r["display_username"], "u2": cur["u"]}
        else:
            note = {"event_id": r["event_id"], "ts": r["ts"], "count": 1, "u": r["display_username"], "u2": None}
        current[k] = note
        final[r["event_id"]] = (note["count"], note["u2"])
    return final
