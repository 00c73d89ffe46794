"""Removal of word passages that also occur elsewhere in a corpus.

A passage counts as repeated when ``window`` consecutive words also stand
somewhere else, in the same text or in another. Comparing every window of
that length would shuffle a row for each word of the corpus. Instead the
search goes level by level, and only what is repeated at one length is looked
at again at twice that length:

1. *Half length.* Of the half-length windows inside a full window, the one
   with the smallest hash represents it. Neighbouring full windows mostly share
   it, so a text sends about one row for nine words. A full window can only be
   repeated if its representative is.
2. *Full length.* The full windows behind a repeated representative first
   compare as one run. Equal runs settle all their windows at once, so the
   inside of a long copy costs no more rows. Only where texts start to differ
   are single windows compared.

The search ends when no candidates are left, and its result is exact up to
hash collisions: full windows compare by two hashes of 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.llm.words import NOT_SPACE, map_texts, scramble, split_words, window_hashes, word_hashes
from emojitally.session import stage

KEY = ["doc_id", "text_key"]


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _window_runs(window: int):
    """Runs of neighbouring full windows that share their smallest half-length window."""
    half = (window + 1) // 2
    choices = window - half + 1

    def runs(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column("text"), NOT_SPACE)
        hashes = word_hashes(words)
        halves, full = window_hashes(hashes, half), window_hashes(hashes, window)
        # The smallest hash wins, the leftmost of equal ones; its place rides in the low bits.
        place = np.uint64(max(1, len(halves)).bit_length())
        best = (halves >> place << place) | np.arange(len(halves), dtype=np.uint64)
        size = 1
        while size < choices:
            shift = min(size, choices - size)
            best = np.minimum(best[:-shift], best[shift:]) if len(best) > shift else best[:0]
            size += shift
        begin = np.flatnonzero(words.room()[:len(full)] >= window)
        chosen = (best[begin] & ((np.uint64(1) << place) - np.uint64(1))).astype(np.int64)
        new = np.ones(len(begin), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (np.diff(begin) != 1)
        head = np.flatnonzero(new)
        count = np.diff(np.append(head, len(begin)))
        first, last = begin[head], begin[head] + count - 1
        owner = words.owner()[first] if len(first) else first
        rows = batch.select(KEY).take(pa.array(owner))
        both = full[first] * np.uint64(3) + full[last] * np.uint64(5) + count.astype(np.uint64)
        return {"doc_id": rows.column(0), "text_key": rows.column(1), "start": pa.array(first - words.first[owner]),
                "windows": pa.array(count), "half": _signed(halves[chosen[head]]), "run": _signed(scramble(both))}

    return runs


def _single_windows(window: int):
    """Each full window of the listed runs of a text."""
    def singles(batch: pa.RecordBatch) -> dict:
        words = split_words(batch.column("text"), NOT_SPACE)
        hashes = word_hashes(words)
        listed = batch.column("runs")
        owner = np.repeat(np.arange(len(batch)), np.asarray(listed.value_lengths()))
        start, count = (np.asarray(listed.flatten().field(name)) for name in ("start", "windows"))
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start, owner = np.repeat(start, count) + inside, np.repeat(owner, count)
        at = words.first[owner] + start
        rows = batch.select(KEY).take(pa.array(owner))
        return {"doc_id": rows.column(0), "text_key": rows.column(1), "start": pa.array(start),
                "hash": _signed(window_hashes(hashes, window)[at]),
                "check": _signed(window_hashes(hashes, window, check=True)[at])}

    return singles


def _by_text(rows: DataFrame, documents: DataFrame, columns: list[str], name: str, how: str) -> DataFrame:
    """Texts with the rows found for them as one list; a list is never longer than its text."""
    lists = (rows.groupBy(*KEY).agg(F.collect_list(F.struct(*columns)).alias(name))
             .withColumnsRenamed({"doc_id": "of_id", "text_key": "of_key"}))
    return documents.join(lists, documents.doc_id.eqNullSafe(lists.of_id) & (documents.text_key == lists.of_key),
                          how).drop("of_id", "of_key")


def repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Runs of window starts that are repeated: ``doc_id, text_key, start, windows``.

    ``start`` counts words from 0 and ``windows`` windows begin from there on.
    ``text_key`` is ``xxhash64(text)``; with ``doc_id`` it tells rows apart,
    so that null or repeated ids do no harm.
    """
    documents = _keyed(documents)
    signature = "doc_id long, text_key long, start long, windows long"
    runs = stage(map_texts(documents, _window_runs(window), f"{signature}, half long, run long"))
    # Grouped sides are settled before they are joined: only then can Spark split a key that very many rows share.
    halves = stage(runs.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half"))
    candidates = stage(runs.join(halves, "half", "left_semi"))

    # `keeper` stands for equal runs when their windows compare with those of other runs.
    equal = candidates.groupBy("half", "run").agg(F.count("*").alias("n"), F.min("text_key").alias("keeper"))
    differing = equal.groupBy("half").agg((F.count("*") > 1).alias("differs"))
    equal = stage(equal.join(differing, "half"))
    compared = stage(candidates.join(equal, ["half", "run"])
                     .select(*KEY, "start", "windows", (F.col("n") > 1).alias("whole"),
                             (F.col("differs") & ((F.col("n") == 1) | (F.col("text_key") == F.col("keeper"))))
                             .alias("open"))
                     .filter("whole or open"))

    listed = _by_text(compared.filter("open"), documents, ["start", "windows"], "runs", "inner")
    singles = stage(map_texts(listed, _single_windows(window), "doc_id long, text_key long, start long, hash long, "
                                                               "check long"))
    again = stage(singles.groupBy("hash", "check").agg(F.count("*").alias("n")).filter("n > 1").select("hash", "check"))
    return (compared.filter("whole").select(*KEY, "start", "windows")
            .unionByName(singles.join(again, ["hash", "check"], "left_semi")
                         .select(*KEY, "start", F.lit(1).cast("long").alias("windows"))))


def _kept_text(window: int):
    def cut(batch: pa.RecordBatch) -> dict:
        texts, removed, kept_texts, totals = batch.column("text").to_pylist(), [], [], []
        for text, runs in zip(texts, batch.column("runs").to_pylist(), strict=True):
            words = (text or "").encode().split()
            totals.append(len(words))
            if runs:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [run["start"] for run in runs], 1)
                np.add.at(edges, [run["start"] + run["windows"] + window - 1 for run in runs], -1)
                kept = np.cumsum(edges[:-1]) == 0
                words = [words[i] for i in np.flatnonzero(kept)]
            removed.append(totals[-1] - len(words))
            kept_texts.append(b" ".join(words))
        return {"doc_id": batch.column("doc_id"), "n_words": pa.array(totals, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "text": pa.array(kept_texts, pa.binary()).cast(pa.string())}

    return cut


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Every text without the words that a repeated window covers: ``doc_id, n_words, n_removed, text``.

    Windows are judged on the given texts, so all copies of a passage go. The
    kept words are joined by single spaces. A null text counts as empty and
    gives an empty text; texts shorter than a window stay whole; rows that
    repeat an id and text are copies of each other. Other columns are ignored.
    """
    found = repeated_passages(documents, window)
    listed = _by_text(found, _keyed(documents), ["start", "windows"], "runs", "left")
    return map_texts(listed, _kept_text(window), "doc_id long, n_words long, n_removed long, text string")


def digest_of_kept_text(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``kept_sha256``, its SHA-256 in lower-case hex."""
    return texts.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
