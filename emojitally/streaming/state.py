"""State maps of live jobs, and the state store that they need."""

from __future__ import annotations

import pickle
import zlib
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch then writes what it changed, not all files of the store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


PAGE_ENTRIES = 512


def _place(key: tuple, pages: int) -> int:
    """The page of a key, the same in every process."""
    return zlib.crc32(repr(key).encode()) % pages if pages > 1 else 0


def _plain(value: Any) -> Any:
    """Rows and named tuples as tuples, which is what the state takes."""
    if isinstance(value, tuple):
        return tuple(value)
    return [_plain(item) for item in value] if isinstance(value, list) else value


class Entries:
    """A state map; what a batch reads and changes is held in memory until `save`.

    Nothing is asked of an empty map, and what a batch both sets and drops is never stored.
    """

    def __init__(self, state):
        self.state = state
        self._forget()

    def _forget(self) -> None:
        self.held, self.changed, self.absent, self.is_empty = {}, set(), set(), None

    def get(self, *key, default: tuple = (None,)) -> tuple:
        if key not in self.held:
            if self.is_empty is None:
                self.is_empty = not self.state.exists()
            found = None if self.is_empty else self.state.getValue(key)
            self.held[key] = None if found is None else tuple(_plain(value) for value in found)
            if found is None:
                self.absent.add(key)
        return default if self.held[key] is None else self.held[key]

    def put(self, *key, value: tuple | None) -> None:
        """Set an entry, or drop it with None."""
        self.held[key] = value
        self.changed.add(key)

    def save(self) -> None:
        for key in self.changed:
            if self.held[key] is not None:
                self.state.updateValue(key, tuple(_plain(value) for value in self.held[key]))
            elif key not in self.absent:
                self.state.removeKey(key)
        self._forget()


class Pages:
    """A map like `Entries` for batches that touch very many small entries.

    A call to the state takes far longer than the work on an entry. Entries
    therefore lie together in pages that are read and written whole. The number
    of pages grows with the map, so a page stays small.
    """

    def __init__(self, handle: StatefulProcessorHandle, name: str):
        self.state = handle.getMapState(name, "page long", "entries binary")
        self.pages, self.held, self.changed = 0, {}, set()

    def _page(self, number: int) -> dict:
        if number not in self.held:
            found = self.state.getValue((number,))
            self.held[number] = pickle.loads(found[0]) if found else {}
        return self.held[number]

    def _count(self) -> int:
        """The number of pages, which the first one notes under None."""
        self.pages = self.pages or self._page(0).pop(None, 1)
        return self.pages

    def _page_of(self, key: tuple) -> dict:
        return self._page(_place(key, self._count()))

    def get(self, *key, default: tuple = (None,)) -> tuple:
        return self._page_of(key).get(key, default)

    def put(self, *key, value: tuple | None) -> None:
        """Set an entry, or drop it with None."""
        self.changed.add(key)
        if value is None:
            self._page_of(key).pop(key, None)
        else:
            self._page_of(key)[key] = value

    def save(self) -> None:
        written = {_place(key, self.pages) for key in self.changed}
        if any(len(self.held[number]) > PAGE_ENTRIES for number in written):
            written = self._deal_anew()
        for number in written:
            page = self.held[number]
            if number == 0 and self.pages > 1:
                page[None] = self.pages
            if page:
                self.state.updateValue((number,), (pickle.dumps(page),))
            else:
                self.state.removeKey((number,))
        self.pages, self.held, self.changed = 0, {}, set()

    def _deal_anew(self) -> set[int]:
        """Spread all entries over so many pages that each is about half full."""
        entries = {key: value for number in range(self.pages) for key, value in self._page(number).items()}
        before, self.pages = self.pages, 2 * len(entries) // PAGE_ENTRIES + 1
        self.held = {number: {} for number in range(max(before, self.pages))}
        for key, value in entries.items():
            self._page_of(key)[key] = value
        return set(self.held)


def start_with_maps(writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state holds maps or lists, which only RocksDB can store."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        conf.set(name, value)  # a stream keeps the settings it was started with
    try:
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
