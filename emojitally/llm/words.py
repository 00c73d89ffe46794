"""Words of many texts at once, as numpy arrays over one Arrow column.

The functions run inside ``mapInArrow`` tasks. They look at the UTF-8 bytes of
a whole slice of texts together, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emojitally.functions.workers import ship_package_by_value

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024
BATCH_ROWS = 1000
_BYTES = np.arange(256)
#: Bytes that are no ASCII white space.
NOT_SPACE = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: Digits, lower-case ASCII letters and all bytes of other characters.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)
_LETTER_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_CHECK_STEP = 0xD6E8FEB86659FD93
#: Characters of scripts without spaces between words, and the punctuation that goes with them.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_WIDE_MARKS = r"[\x{3000}-\x{3003}\x{3008}-\x{301F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF61}-\x{FF65}]"
#: Bytes that all of these characters, but few others, begin with.
_MAY_BE_UNSPACED = np.isin(_BYTES, [0xE0, 0xE1, *range(0xE3, 0xF5)])

ship_package_by_value()


@dataclass
class Words:
    """Words of consecutive texts: byte ranges in ``data``; text ``i`` owns words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def room(self) -> np.ndarray:
        """How many words its text has from each word on, the word included."""
        return np.repeat(self.first[1:], np.diff(self.first)) - np.arange(self.first[-1])


def text_bytes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (a null counts as empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def split_words(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> Words:
    """Longest runs of the bytes marked in ``inside``, within each text."""
    data, offsets = text_bytes(texts, lower)
    kept = inside[data]
    begins, ends = kept.copy(), kept.copy()
    begins[1:] &= ~kept[:-1]
    ends[:-1] &= ~kept[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], ends[tails] = kept[heads], kept[tails]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def spaced(texts: pa.Array, sentence_end: str = " ") -> pa.Array:
    """Texts with blanks around each character of a script without spaces, so that each is a word.

    Wide punctuation becomes blank, wide full stops and the like become ``sentence_end``.
    """
    if _MAY_BE_UNSPACED[text_bytes(texts)[0]].any():
        texts = pc.replace_substring_regex(texts, r"[\x{3002}\x{FF01}\x{FF1F}\x{FF0E}]", sentence_end)
        texts = pc.replace_substring_regex(texts, _WIDE_MARKS, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    return texts


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value's information over all its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_CHECK_STEP)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, equal for equal words in every task."""
    out = np.empty(len(words.start), np.uint64)
    done = 0
    while done < len(out):  # pieces bound the memory that a very long text takes
        low = words.start[done]
        upto = max(done + 1, int(np.searchsorted(words.stop, low + SLICE_BYTES, "right")))
        piece = words.data[low:words.stop[upto - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTER_VALUES[piece] * _powers(_STEP, len(piece)), out=sums[1:])
        begin, end = words.start[done:upto] - low, words.stop[done:upto] - low
        out[done:upto] = (sums[end] - sums[begin]) * _powers(pow(_STEP, -1, 1 << 64), len(piece))[begin]
        done = upto
    return scramble(out)


def window_hashes(hashes: np.ndarray, length: int, check: bool = False) -> np.ndarray:
    """A hash of every ``length`` consecutive words, put together from windows of half the length.

    ``check`` selects a second, independent hash.
    """
    step = _CHECK_STEP if check else _STEP
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    out, size = hashes, 1
    for bit in bin(length)[3:]:
        out = out[:-size] * np.uint64(pow(step, size, 1 << 64)) + out[size:]
        size *= 2
        if bit == "1":
            out = out[:-1] * np.uint64(step) + hashes[size:]
            size += 1
    return scramble(out)


def slices(batch: pa.RecordBatch, column: str = "text", rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds a few MB of text in at most ``rows`` rows, or one longer text."""
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, "right")) - 1)
        end = min(end, begin + rows)
        yield batch.slice(begin, end - begin)
        begin = end


def columns_of(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns, strict=True))


def with_fields(frame: DataFrame, more: str) -> StructType:
    """The frame's schema with more columns at its end."""
    return StructType([*frame.schema.fields, *StructType.fromDDL(more).fields])


def keep_batches_small(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most ``BATCH_ROWS`` rows from now on in this session.

    Batches of Spark's own size, 10,000 rows, of long texts take hundreds of MB
    in the JVM and again in the Python worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def map_texts(frame: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: StructType | str,
              column: str = "text", rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``function`` to slices of the frame's rows; it returns the output columns by name."""
    keep_batches_small(frame.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, column, rows):
                yield pa.RecordBatch.from_pydict(function(piece))
        pa.default_memory_pool().release_unused()  # the worker stays for later tasks

    return frame.mapInArrow(run, schema)
