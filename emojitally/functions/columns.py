"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from emojitally.config import LIKE_ACTION_TYPE


def in_values(col: Column | str, values: Iterable[str]) -> Column:
    """Exact membership in a settings list; ``isin([])`` folds to false."""
    col = F.col(col) if isinstance(col, str) else col
    values = list(values)
    if not values:
        return F.lit(False)
    return col.isin(values)


def is_live_like(prefix: str = "") -> Column:
    """A like action that was not trashed."""
    return (F.col(f"{prefix}post_action_type_id") == LIKE_ACTION_TYPE) & F.col(f"{prefix}deleted_at").isNull()


def change_indicator(delta: Column) -> Column:
    """'(+n)', '(-n)' or '(no change)' for a signed difference."""
    return (F.when(delta > 0, F.concat(F.lit("(+"), delta.cast("string"), F.lit(")")))
            .when(delta < 0, F.concat(F.lit("(-"), F.abs(delta).cast("string"), F.lit(")")))
            .otherwise(F.lit("(no change)")))


def ts_minus(ts: Column, seconds: float) -> Column:
    """A timestamp moved back by a number of seconds (microsecond exact)."""
    return ts - F.make_dt_interval(secs=F.lit(seconds))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


DAY_MICROS = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the day of a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)) * F.lit(DAY_MICROS))
