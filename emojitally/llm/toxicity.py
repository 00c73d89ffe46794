"""Toxic texts, and the sentences that make them so, learned from labels of whole texts.

Labels say whether a text is toxic, not where. So each sentence gets a
probability of its own, and a text is toxic if any sentence is (noisy-or):
``1 - product(1 - p)``. Fitting that to the labels of texts teaches the model
which words offend, and its sentence scores then show where. Words also count
by their beginnings, because languages inflect insults as they do other words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.llm.words import ALPHANUMERIC, Words, columns_of, keep_batches_small, map_texts, scramble, slices, \
    spaced, split_words, with_fields, word_hashes
from emojitally.session import stage

BUCKET_BITS = 20
#: A word counts as a whole and by its first bytes, as many as these if it is longer.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Log-odds from which the words of a sentence add up; without telling words it does not offend.
BASE = -4.0
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class ToxicityModel:
    """Weights of the word buckets that have one; none is below 0."""

    buckets: np.ndarray
    weights: np.ndarray


def _sentences(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of some texts, and the number of the sentence that each stands in."""
    words = split_words(spaced(pc.utf8_lower(pc.fill_null(texts, "")), ". "), ALPHANUMERIC)
    place = np.cumsum(_ENDS_SENTENCE[words.data])[words.start] if len(words.start) else words.start
    new = np.ones(len(place), bool)
    new[1:] = place[1:] != place[:-1]
    new[words.first[:-1][np.diff(words.first) > 0]] = True
    return words, np.cumsum(new) - 1


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The word and the bucket of each feature."""
    at, buckets = [np.arange(len(words.start))], [word_hashes(words)]
    for size in BEGINNINGS:
        longer = np.flatnonzero(words.stop - words.start > size)
        start = words.start[longer]
        at.append(longer)
        buckets.append(word_hashes(Words(words.data, start, start + size, words.first)) + np.uint64(size << 40))
    return np.concatenate(at), (scramble(np.concatenate(buckets)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _softplus(x: np.ndarray | float) -> np.ndarray:
    return np.logaddexp(0, x)


def _charge(weight: np.ndarray) -> np.ndarray:
    """``-log(1 - p)`` of sentences by their summed weights, 0 for a weight of 0; over a text it adds up."""
    return _softplus(BASE + weight) - _softplus(BASE)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, hold each bucket; the bucket after the last counts all texts."""
    counts = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int64)
    for batch in batches:
        for piece in slices(batch):
            words = _sentences(piece.column("text"))[0]
            at, buckets = _features(words)
            pairs = np.unique(words.owner()[at] << BUCKET_BITS | buckets)
            owner = np.append(pairs >> BUCKET_BITS, np.arange(len(piece)))
            held = np.append(pairs & ((1 << BUCKET_BITS) - 1), np.full(len(piece), 1 << BUCKET_BITS))
            toxic = np.asarray(piece.column("toxic")) > 0
            counts += [np.bincount(held, minlength=counts.shape[1]),
                       np.bincount(held[toxic[owner]], minlength=counts.shape[1])]
    some = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(some), "texts": pa.array(counts[0, some]),
                                      "toxic": pa.array(counts[1, some])})


def telling_buckets(labelled: DataFrame, least_texts: int = 6, least_excess: float = 5.0) -> np.ndarray:
    """Buckets that clearly more toxic texts hold than chance would have it (in standard deviations).

    ``text`` and ``toxic`` of all rows are counted.
    """
    keep_batches_small(labelled.sparkSession)
    counts = stage(labelled.select("text", "toxic").mapInArrow(_bucket_counts, "bucket long, texts long, toxic long")
                   .groupBy("bucket").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))
    everything = counts.filter(F.col("bucket") == 1 << BUCKET_BITS).first()
    if everything is None:
        return np.empty(0, np.int64)
    share = everything["toxic"] / everything["texts"]
    spread = F.sqrt(F.greatest(F.col("texts") * (share * (1 - share)), F.lit(1e-9)))
    telling = counts.filter((F.col("toxic") >= least_texts) & (F.col("bucket") < 1 << BUCKET_BITS)
                            & ((F.col("toxic") - F.col("texts") * share) / spread >= least_excess))
    return np.sort(telling.select("bucket").toPandas()["bucket"].to_numpy(np.int64))


def _examples(known: np.ndarray):
    """Each text's distinct pairs of sentence and known bucket."""
    def run(batch: pa.RecordBatch) -> dict:
        words, sentence = _sentences(batch.column("text"))
        at, buckets = _features(words)
        used = np.isin(buckets, known)
        pairs = np.unique(sentence[at[used]] << BUCKET_BITS | buckets[used])
        first = np.append(sentence, sentence[-1:] + 1)[words.first] if len(sentence) else words.first
        edges = np.searchsorted(pairs, first << BUCKET_BITS)
        pairs = [pairs[a:b] - (begin << BUCKET_BITS) for a, b, begin in zip(edges, edges[1:], first, strict=False)]
        return {"toxic": batch.column("toxic"), "pairs": pa.array([own.tobytes() for own in pairs], pa.binary())}

    return run


def fit_noisy_or(texts: list[np.ndarray], toxic: np.ndarray, known: np.ndarray, steps: int = 200, rate: float = 0.1,
                 penalty: float = 3e-4) -> ToxicityModel:
    """Fit sentence scores to labels of texts by gradient descent (Adam).

    ``texts`` holds pairs of sentence and bucket as `_examples` makes them; each
    ``known`` bucket gets a weight. A further cause that any text has ("leak")
    takes up labels that no sentence explains.
    """
    pairs = np.concatenate([*texts, np.empty(0, np.int64)])
    owner = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
    column = np.searchsorted(known, pairs & ((1 << BUCKET_BITS) - 1))
    sentences, sentence = np.unique(owner << 40 | pairs >> BUCKET_BITS, return_inverse=True)
    text_of = sentences >> 40
    values = np.append(np.ones(len(known)), -3.0)  # the last is the leak
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weight = np.bincount(sentence, values[column], len(sentences))
        total = np.bincount(text_of, _charge(weight), len(texts)) + _softplus(values[-1])
        pull = np.where(toxic, -1 / np.maximum(np.expm1(np.minimum(total, 50)), 1e-9), 1.0) / max(1, len(texts))
        by_sentence = pull[text_of] / (1 + np.exp(-BASE - weight))
        slope = np.append(np.bincount(column, by_sentence[sentence], len(known)) + penalty * values[:-1],
                          pull.sum() / (1 + np.exp(-values[-1])))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        values -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        values[:-1] = np.maximum(values[:-1], 0)
    return ToxicityModel(known, values[:-1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, counted: int = 50_000, sample: int = 4000) -> ToxicityModel:
    """Learn from the texts whose ``doc_id`` has a label ``toxic`` (1 or 0).

    Which words tell is counted on at most ``counted`` labelled ids. Their weights are
    fitted on at most ``sample`` of these, and only on the telling words in them, so
    long texts take little room. Ids are chosen by a hash; their bounded number lets
    the labels go to the texts, which are never shuffled. An id with several
    labels is toxic if one says so; null labels and ids do not count.
    """
    chosen = stage(labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
                   .agg(F.max("toxic").alias("toxic")).withColumn("order", F.xxhash64("doc_id"))
                   .orderBy("order", "doc_id").limit(counted))
    documents = documents.select("doc_id", "text")
    known = telling_buckets(documents.join(F.broadcast(chosen), "doc_id"))
    fitted = chosen.orderBy("order", "doc_id").limit(sample)
    rows = (map_texts(documents.join(F.broadcast(fitted), "doc_id").select("toxic", "text"), _examples(known),
                      "toxic int, pairs binary")
            .orderBy(F.xxhash64("pairs"), "toxic").limit(sample).collect())
    return fit_noisy_or([np.frombuffer(row["pairs"], np.int64) for row in rows],
                        np.array([row["toxic"] > 0 for row in rows], bool), known)


def _scores(model: ToxicityModel, offending: float):
    def run(batch: pa.RecordBatch) -> dict:
        words, sentence = _sentences(batch.column("text"))
        heads = np.flatnonzero(np.diff(sentence, prepend=-1))
        at, buckets = _features(words)
        place = np.minimum(np.searchsorted(model.buckets, buckets), len(model.buckets) - 1)
        known = np.flatnonzero(model.buckets[place] == buckets) if len(model.buckets) else place[:0]
        pairs = np.unique(sentence[at[known]] << BUCKET_BITS | place[known])  # a repeated word counts once
        charge = _charge(np.bincount(pairs >> BUCKET_BITS, model.weights[pairs & ((1 << BUCKET_BITS) - 1)], len(heads)))
        text_of = np.searchsorted(words.first, heads, "right") - 1
        score = -np.expm1(-np.bincount(text_of, charge, len(batch)))
        found = [[] for _ in range(len(batch))]
        tails = np.append(heads[1:], len(sentence)) - 1
        for i in np.flatnonzero(-np.expm1(-charge) >= offending):
            found[text_of[i]].append(words.data[words.start[heads[i]]:words.stop[tails[i]]].tobytes().decode())
        return {**columns_of(batch), "score": pa.array(score), "offending": pa.array(found, pa.list_(pa.string()))}

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel, offending: float = 0.3) -> DataFrame:
    """All columns of the documents, then ``score`` and ``offending``.

    ``score`` is the probability that any sentence offends, 0 for texts without
    words and for null. ``offending`` lists the sentences, in lower case, whose own
    probability is at least the given one. Columns of the same names are replaced.
    """
    documents = documents.drop("score", "offending")
    return map_texts(documents, _scores(model, offending),
                     with_fields(documents, "score double, offending array<string>"))
