"""Allowing and blocking web addresses by lists of hosts and paths.

A list becomes one array sorted by 64-bit hashes of its entries. Spark hands the
file to every machine once, where all tasks read it as mapped memory. An address
is looked up by each entry that could cover it: its host and the domains above,
with each leading part of its path. Binary search finds the hashes, and the
stored entry itself is compared, so two entries of one hash are told apart.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emojitally.functions.workers import ship_package_by_value
from emojitally.llm.words import columns_of, with_fields

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty for null and other texts."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def digest_array(rules: dict[str, str], blocked: Iterable[str]) -> np.ndarray:
    """All entries sorted by hash, each with its rule's verdict (or none) and whether the block list holds it."""
    blocked = set(blocked)
    rows = [(xxhash.xxh64_intdigest(entry.encode()), entry.encode(), rules.get(entry, ""), entry in blocked)
            for entry in blocked | set(rules)]
    width = max((len(row[1]) for row in rows), default=1)
    return np.sort(np.array(rows, [("digest", "<u8"), ("entry", f"S{width}"), ("verdict", "U5"), ("blocked", "?")]),
                   order=["digest", "entry"])


def read_block_list(spark: SparkSession, path: str) -> list[str]:
    """Entries for `judge_addresses` from text files with one host, or host and path, a line.

    Hosts count in lower case. Blank lines and lines that begin with ``#`` are left out.
    """
    line = F.regexp_replace("value", r"^\s+|\s+$", "")
    host = F.substring_index(line, "/", 1)
    rest = F.substr(line, F.length(host) + 1)
    entry = F.concat(F.translate(host, _UPPER, _LOWER), F.when(rest == "", "/").otherwise(rest))
    listed = spark.read.text(path).filter((line != "") & ~line.startswith("#"))
    return [row["entry"] for row in listed.select(entry.alias("entry")).distinct().collect()]


def share_list(spark: SparkSession, entries: np.ndarray) -> str:
    """Hand the sorted list to all machines; returns the name under which tasks find it."""
    name = f"addresses-{hashlib.sha256(entries.tobytes()).hexdigest()[:24]}.npy"
    path = os.path.join(SparkFiles.getRootDirectory(), name)  # Spark's own folder, which it removes at its end
    if not os.path.exists(path):
        np.save(path, entries)
        spark.sparkContext.addFile(path)
    return name


def _covering(host: str, path: str, path_sizes: list[int]) -> Iterator[bytes]:
    """Every entry that would cover an address."""
    paths = [path[:size] for size in path_sizes if size <= len(path)]
    while paths and host:
        for start in paths:
            yield f"{host}{start}".encode()
        _, _, host = host.partition(".")


def look_up(entries: np.ndarray, keys: list[bytes]) -> np.ndarray:
    """The place of each key in the list, or -1."""
    digests = np.array([xxhash.xxh64_intdigest(key) for key in keys], np.uint64)
    place, found = np.searchsorted(entries["digest"], digests), np.full(len(keys), -1)
    wanted = np.array(keys, object)
    open_ = np.flatnonzero(place < len(entries))
    while len(open_):
        open_ = open_[entries["digest"][place[open_]] == digests[open_]]
        same = entries["entry"][place[open_]].astype(object) == wanted[open_]
        found[open_[same]] = place[open_[same]]
        open_ = open_[~same]  # another entry of the same hash may follow
        place[open_] += 1
        open_ = open_[place[open_] < len(entries)]
    return found


def _judge(entries: np.ndarray, path_sizes: list[int], batch: pa.RecordBatch) -> dict:
    keys, owner = [], []
    for row, address in enumerate(zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)):
        covering = list(_covering(*address, path_sizes))
        keys += covering
        owner += [row] * len(covering)
    found = look_up(entries, keys)
    rule, verdict, longest = [None] * len(batch), ["allow"] * len(batch), [-1] * len(batch)
    for i in np.flatnonzero(found >= 0):
        entry, row = entries[found[i]], owner[i]
        if entry["verdict"] and len(keys[i]) > longest[row]:
            rule[row], verdict[row], longest[row] = keys[i].decode(), str(entry["verdict"]), len(keys[i])
        elif entry["blocked"] and rule[row] is None:
            verdict[row] = "block"
    return {"rule": pa.array(rule, pa.string()), "verdict": pa.array(verdict, pa.string())}


def judge_addresses(pages: DataFrame, rules: dict[str, str], blocked: Iterable[str] = (),
                    url: str = "url") -> DataFrame:
    """All columns of the pages, then ``host, path, rule, verdict``.

    An entry like ``example.net/en/`` covers its host and all subdomains where
    the path starts with the entry's. ``rules`` maps entries to ``block`` or
    ``allow``; the longest one that covers an address decides. Addresses without
    a rule are blocked if an entry of ``blocked`` covers them, else allowed. Null
    or malformed addresses have an empty host and path and are allowed. Columns
    of the same names are replaced.
    """
    entries = digest_array(rules, blocked)
    name = share_list(pages.sparkSession, entries)
    path_sizes = sorted({len(entry) - entry.index(b"/") for entry in entries["entry"].tolist()})
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url)),
                                                                       "path": path_of(F.col(url))})
    ship_package_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.load(SparkFiles.get(name), mmap_mode="r")
        for batch in batches:
            yield pa.RecordBatch.from_pydict(columns_of(batch) | _judge(listed, path_sizes, batch))

    return pages.mapInArrow(run, with_fields(pages, "rule string, verdict string"))
