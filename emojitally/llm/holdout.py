"""Rows kept apart from learning, to measure a model on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """True for about a quarter of all keys: CRC-32 of the key's text leaves 2 when divided by 4; false for null."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))
