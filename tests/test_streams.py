"""Live clicks that arrive out of order, and counts that are written as they change."""

import datetime as dt

from emojitally.sources.tables import SCHEMAS
from emojitally.operators.toggles import reaction_change_events
from emojitally.streaming.state import Entries, Pages

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


class Forum:
    def __init__(self, spark):
        def table(name, *rows):
            return spark.createDataFrame([tuple(row.get(field) for field in SCHEMAS[name].names) for row in rows],
                                         SCHEMAS[name])

        self.posts = table("posts", *[{"id": i, "topic_id": 1, "user_id": 9, "post_type": "regular"} for i in (1, 2, 3)])
        self.topics = table("topics", {"id": 1, "category_id": 1, "is_private": False})
        self.categories = table("categories", {"id": 1, "read_restricted": False})
        self.users = table("users", *[{"id": i, "username": f"u{i}"} for i in range(1, 10)])
        self.topic_users = table("topic_users", {"topic_id": 1, "user_id": 99})


def deliver(spark, folder, number, *clicks):
    """One file of clicks: (event, member, post, seconds of the click, seconds of its arrival)."""
    def at(seconds):
        return None if seconds is None else START + dt.timedelta(seconds=seconds)

    rows = [(event, at(ts), at(received), user, post, "clap", "web") for event, user, post, ts, received in clicks]
    frame = spark.createDataFrame(rows, SCHEMAS["reaction_toggles"]).coalesce(1)
    frame.write.mode("append").parquet(folder)


class CountedMap:
    """A state map in memory that counts the calls it gets."""

    def __init__(self):
        self.rows, self.calls = {}, 0

    def getMapState(self, name, key, value):
        return self

    def exists(self):
        self.calls += 1
        return bool(self.rows)

    def getValue(self, key):
        self.calls += 1
        return self.rows.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self.rows[key] = value

    def removeKey(self, key):
        self.calls += 1
        del self.rows[key]


def test_pages_take_few_calls_and_keep_every_entry():
    state, wanted = CountedMap(), {}
    pages = Pages(state, "choices")
    for batch in range(6):
        for i in range(batch * 1000, batch * 1000 + 3000):
            wanted[i, -i] = None if i % 7 == batch else ("clap", i, batch)
            pages.get(i, -i)
            pages.put(i, -i, value=wanted[i, -i])
        pages.save()
        assert all(pages.get(*key, default=None) == value for key, value in wanted.items())
        pages.save()
    assert state.calls < 1000 and len(state.rows) > 10
    for key in wanted:
        pages.put(*key, value=None)
    pages.save()
    assert len(state.rows) == 1 and pages.get(8, -8, default=None) is None


def test_entries_dropped_within_a_batch_are_never_stored():
    state = CountedMap()
    entries = Entries(state)
    for i in range(100):
        assert entries.get(i) == (None,)
        entries.put(i, value=(i,))
        entries.put(i, value=None if i else (0,))
    entries.save()
    assert state.rows == {(0,): (0,)} and state.calls == 2
    entries.put(0, value=None)
    entries.save()
    assert not state.rows
