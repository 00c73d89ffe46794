"""Build small forum tables from a few dict rows (missing columns are NULL)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from emojitally.sources.tables import SCHEMAS

T0 = datetime(2024, 1, 10, 12, 0, tzinfo=timezone.utc)


def at(minutes: float = 0, days: float = 0) -> datetime:
    return T0 + timedelta(minutes=minutes, days=days)


class Forum:
    def __init__(self, spark, **tables):
        self.spark = spark
        self._frames = {}
        for name, schema in SCHEMAS.items():
            rows = tables.get(name, [])
            data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
            self._frames[name] = spark.createDataFrame(data, schema)

    def __getattr__(self, name):
        frames = self.__dict__.get("_frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)
