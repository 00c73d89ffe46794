"""Texts that hold passages of a benchmark, even when some words were replaced.

Spaced seeds find them: a mask looks at some words of a short stretch and
ignores the others, so a replaced word does no harm where the mask ignores it.
Texts and benchmark are joined on the hashes of masked stretches, and around
each hit the words are compared one by one.

The default masks find every stretch of 13 words with up to two replaced: in
whatever places these are, one of the masks fits beside them. Items too short
for that have masks of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.llm.words import ALPHANUMERIC, Words, map_texts, scramble, spaced, split_words, word_hashes
from emojitally.session import stage

MASKS = ("1111011", "1110100011")
STRETCH = 13
REPLACED = 2
#: Each of the first 7 words is ignored by the first of ``MASKS`` or by one of these.
SHORT_MASKS = ("0111110", "1001111", "1110101")
SHORT = 7
_BEFORE = STRETCH - min(map(len, MASKS))
_AROUND = np.arange(-_BEFORE, STRETCH)
_SLOT_BITS = 24


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words and their hashes; in scripts without spaces each character is a word."""
    words = split_words(spaced(pc.utf8_lower(pc.fill_null(texts, ""))), ALPHANUMERIC)
    return words, word_hashes(words)


def _whole_lines(words: Words, at: np.ndarray, length: int) -> np.ndarray:
    """Which of the stretches that begin ``at`` are all the words of a line."""
    line = np.append(np.cumsum(words.data == 0x0A)[words.start] if len(words.start) else words.start, -1)
    edge = np.ones(len(line), bool)  # words that begin a line or text, and the end
    edge[1:] = line[1:] != line[:-1]
    edge[words.first] = True
    return edge[at] & edge[at + length]


def masks_for(length: int) -> tuple[str, ...]:
    """The masks that find an item of so many words."""
    if length < SHORT:
        return ("1" * length,)
    return MASKS if length >= STRETCH else (MASKS[0], *SHORT_MASKS)


def masked_hashes(hashes: np.ndarray, room: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Where the mask fits into a text, and the hash of the words it looks at there."""
    count = max(0, len(hashes) - len(mask) + 1)
    total = np.full(count, int(f"1{mask}", 2), np.uint64)
    for place in [i for i, look in enumerate(mask) if look == "1"]:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place:place + count]
    fits = np.flatnonzero(room[:count] >= len(mask))
    return fits, scramble(total[fits])


def _around(words: Words, hashes: np.ndarray, at: np.ndarray, outside: int) -> pa.Array:
    """The words around each place as one row of bytes; ``outside`` stands for places beyond the text."""
    text = np.searchsorted(words.first, at, "right") - 1
    places = at[:, None] + _AROUND
    inside = (places >= words.first[text][:, None]) & (places < words.first[text + 1][:, None])
    near = np.where(inside, hashes[np.clip(places, 0, max(0, len(hashes) - 1))] | np.uint64(2), np.uint64(outside))
    return pa.array([row.tobytes() for row in near], pa.binary())


def _stretches(keys: list[str], outside: int, masks: list[str], slots=None):
    """Masked stretches of texts: those whose slot is taken, or without slots those by which an item is found."""
    fitting = {mask: np.array([mask in masks_for(length) for length in range(STRETCH + 1)]) for mask in masks}

    def run(batch: pa.RecordBatch) -> dict:
        words, hashes = _words(batch.column("text"))
        room, found = words.room(), []
        for mask in masks:
            at, seeds = masked_hashes(hashes, room, mask)
            if slots is not None:
                slot = seeds >> np.uint64(64 - _SLOT_BITS)
                taken = slots.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
                if "0" not in mask:
                    taken &= _whole_lines(words, at, len(mask))
            else:
                text = np.searchsorted(words.first, at, "right") - 1
                length = np.diff(words.first)[text]
                taken = fitting[mask][np.minimum(length, STRETCH)] & ((length >= STRETCH) | (at == words.first[text]))
            at, seeds = at[taken], seeds[taken]
            found.append((at, seeds))
        at, seeds = (np.concatenate(parts) for parts in zip(*found, strict=True))
        text = np.searchsorted(words.first, at, "right") - 1
        rows = batch.select(keys).take(pa.array(text))
        return {**dict(zip(keys, rows.columns, strict=True)), "seed": pa.array(seeds.view(np.int64)),
                "place": pa.array(at - words.first[text]), "n_words": pa.array(np.diff(words.first)[text]),
                "around": _around(words, hashes, at, outside)}

    return run


def _taken_slots(seeds: DataFrame) -> np.ndarray:
    """A bit for each value of a seed's leading bits that occurs; its size does not depend on the benchmark's."""
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - _SLOT_BITS).alias("slot")).distinct().toPandas()["slot"]
    taken = np.zeros(1 << _SLOT_BITS, np.uint8)
    taken[slots.to_numpy(np.int64)] = 1
    return np.packbits(taken, bitorder="little")


def _masks_in_use(seeds: DataFrame) -> list[str]:
    lengths = seeds.select(F.least("n_words", F.lit(STRETCH)).alias("length")).distinct().collect()
    return sorted({*MASKS, *(mask for row in lengths for mask in masks_for(row["length"]))})


def _compared(batches):
    """Of each hit, the stretches in which enough words agree: how far they reach around it."""
    for batch in batches:
        ours, theirs = (np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64).reshape(-1, len(_AROUND))
                        for name in ("around", "item_around"))
        same = ours == theirs
        agree = np.cumsum(np.pad(same.astype(np.int64), ((0, 0), (1, 0))), 1)
        within = agree[:, STRETCH:] - agree[:, :-STRETCH]
        length = np.minimum(np.asarray(batch.column("item_words")), STRETCH)
        replaced = np.where(length < STRETCH, length >= SHORT, REPLACED)
        whole = ((ours != 0) & (theirs != 1)).sum(1) >= length  # a short item's replaced word is not a missing one
        good = (within >= (length - replaced)[:, None]) & (whole | (length == STRETCH))[:, None]
        some = good.any(1)
        low, high = np.argmax(good, 1), good.shape[1] - 1 - np.argmax(good[:, ::-1], 1) + STRETCH
        column = np.arange(same.shape[1])
        same &= (column >= low[:, None]) & (column < high[:, None])
        first, last = np.argmax(same, 1) - _BEFORE, same.shape[1] - 1 - np.argmax(same[:, ::-1], 1) - _BEFORE
        place = np.asarray(batch.column("place"))
        rows = pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"),
            "first_word": pa.array(place + first), "last_word": pa.array(place + last)})
        yield rows.filter(pa.array(some))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, last_word``: one row for each document and benchmark item that overlap.

    Both sides need an id and ``text``. An overlap is a stretch of 13 words of
    which at most two differ, a whole item of 7 to 12 words of which at most one
    differs, or a shorter item that stands word for word as a line of its own;
    upper case and punctuation make no difference. In scripts without spaces, such as
    Chinese, each character is a word. The two word numbers are the first and
    last that agree, from 0. Null and empty texts match nothing. Repeated rows
    give one result for each pair of ids.
    """
    number, item_number = (frame.schema[name].dataType.simpleString()
                           for frame, name in ((documents, "doc_id"), (benchmark, "item_id")))
    rest = "seed long, place long, n_words long, around binary"
    masks = sorted({mask for length in range(1, STRETCH + 1) for mask in masks_for(length)})
    seeds = stage(map_texts(benchmark.select("item_id", "text"), _stretches(["item_id"], 1, masks),
                            f"item_id {item_number}, {rest}"))
    slots = documents.sparkSession.sparkContext.broadcast(_taken_slots(seeds))
    hits = map_texts(documents.select("doc_id", "text"), _stretches(["doc_id"], 0, _masks_in_use(seeds), slots),
                     f"doc_id {number}, {rest}")
    items = seeds.select("item_id", "seed", F.col("n_words").alias("item_words"), F.col("around").alias("item_around"))
    return (hits.join(items, "seed")
            .mapInArrow(_compared, f"doc_id {number}, item_id {item_number}, first_word long, last_word long")
            .groupBy("doc_id", "item_id").agg(F.min("first_word").alias("first_word"),
                                              F.max("last_word").alias("last_word")))
