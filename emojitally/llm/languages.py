"""Language of texts by the nearest centroid of letter sequences.

A text becomes a vector of its letter trigrams, weighted by how rare they are
(TF-IDF) and brought to length 1. Each language is known by several centroids,
because its texts can be of several kinds. A text has the language of the
centroid with the largest cosine, and is rejected when even that is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.llm.words import columns_of, keep_batches_small, map_texts, slices, text_bytes, with_fields

BUCKETS = 4096
SLICE_ROWS = 128  # each text takes a whole row of buckets
UNKNOWN = "und"
EVERYWHERE = 1.0
_BYTES = np.arange(256)
_LETTER = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each text holds the trigrams of each bucket; anything but letters counts as one blank."""
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", pc.utf8_lower(pc.fill_null(texts, "")), ""))
    letter = _LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[offsets[:-1]] = True  # the blank that begins a text
    at = np.flatnonzero(kept)
    data = np.where(letter, data, 0x20)[at].astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, offsets)))
    grams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    places = owner[:-2] * BUCKETS + ((grams * np.uint32(2654435761)) >> np.uint32(20))
    places = places[owner[:-2] == owner[2:]]
    return np.bincount(places, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32) * rarity
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _texts_per_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for piece in slices(batch, rows=SLICE_ROWS):
            found += (trigram_counts(piece.column("text")) > 0).sum(0)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(np.arange(BUCKETS)), "n": pa.array(found)})


def _count_vectors(batch: pa.RecordBatch) -> dict:
    counts = trigram_counts(batch.column("text")).astype(np.float32)
    return {"lang": batch.column("lang"), "counts": pa.array([row.tobytes() for row in counts], pa.binary())}


def cluster(vectors: np.ndarray, clusters: int, steps: int = 10) -> np.ndarray:
    """Centroids of length 1 by k-means on cosines, begun at vectors spread evenly over the rows."""
    centroids = vectors[np.unique(np.linspace(0, len(vectors) - 1, clusters).astype(int))]
    for _ in range(steps):
        nearest = np.argmax(vectors @ centroids.T, 1)
        centroids = np.array([vectors[nearest == i].mean(0) for i in np.unique(nearest)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


@dataclass
class LanguageModel:
    """Centroids by row, their languages, and the weight of each trigram bucket."""

    languages: list[str]
    centroids: np.ndarray
    rarity: np.ndarray


def learn_languages(texts: DataFrame, clusters: int = 4, sample: int = 300, seed: int = 0) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of all rows where both are given.

    Trigrams are weighed by counts over all texts. The centroids come from a
    random sample of about ``sample`` texts for each language; each language is
    clustered in a task of its own, and only its centroids are collected.
    """
    keep_batches_small(texts.sparkSession)
    texts = texts.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in texts.groupBy("lang").count().collect()}
    holding = (texts.select("text").mapInArrow(_texts_per_bucket, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(BUCKETS)
    for row in holding:
        found[row["bucket"]] = row["n"]
    # The constant keeps trigrams that all texts hold.
    rarity = (np.log((1 + sum(sizes.values())) / (1 + found)) + EVERYWHERE).astype(np.float32)
    shares = {lang: min(1.0, sample / count) for lang, count in sizes.items()}
    chosen = map_texts(texts.sampleBy("lang", shares, seed), _count_vectors, "lang string, counts binary",
                       rows=SLICE_ROWS)
    rows = (chosen.groupBy("lang").applyInPandas(_kinds_of_texts(rarity, clusters), "lang string, centroids binary")
            .orderBy("lang").collect())
    vectors = [np.frombuffer(row["centroids"], np.float32).reshape(-1, BUCKETS) for row in rows]
    means = np.array([own[0] for own in vectors]).reshape(-1, BUCKETS)
    languages, centroids = [], [np.empty((0, BUCKETS), np.float32)]
    for number, (row, own) in enumerate(zip(rows, vectors, strict=True)):
        # A cluster more like another language as a whole stands for texts with a wrong label.
        own = own[np.append(True, np.argmax(own[1:] @ means.T, 1) == number)]
        languages += [row["lang"]] * len(own)
        centroids.append(own)
    return LanguageModel(languages, np.concatenate(centroids), rarity)


def _kinds_of_texts(rarity: np.ndarray, clusters: int):
    """A language's mean vector and its clusters, as the bytes of one array."""
    def run(chosen: pd.DataFrame) -> pd.DataFrame:
        counts = np.array([np.frombuffer(row, np.float32) for row in sorted(chosen["counts"])])
        vectors = _weighted(counts, rarity)
        mean = vectors.mean(0, keepdims=True)
        mean /= max(np.linalg.norm(mean), 1e-9)
        found = np.vstack([mean, cluster(vectors, clusters)]).astype(np.float32)
        return pd.DataFrame({"lang": chosen["lang"][:1], "centroids": [found.tobytes()]})

    return run


def _nearest(model: LanguageModel, least_score: float, full_length: int):
    languages = np.array([*model.languages, UNKNOWN], object)

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text")
        counts = trigram_counts(texts)
        likeness = _weighted(counts, model.rarity) @ model.centroids.T
        likeness = np.hstack([likeness, np.zeros((len(texts), 1), np.float32)])
        best = np.argmax(likeness[:, :max(1, len(model.languages))], 1)
        lettered = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        best[~lettered] = len(model.languages)
        score = np.clip(likeness[np.arange(len(texts)), best], 0, 1).astype(np.float64)
        rejected = ~lettered | (score < least_score * np.minimum(1, counts.sum(1) / full_length)) | (score == 0)
        return {**columns_of(batch), "lang_pred": pa.array(languages[best], pa.string()), "score": pa.array(score),
                "rejected": pa.array(rejected)}

    return run


def identify_languages(documents: DataFrame, model: LanguageModel, least_score: float = 0.1,
                       full_length: int = 200) -> DataFrame:
    """All columns of the documents, then ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the cosine to the nearest centroid. Texts below ``least_score``
    are rejected: they are like no language learned. Texts of fewer than
    ``full_length`` trigrams are never very like a whole language, so less is
    asked of them, in proportion. A null text, one without
    letters, or any text when nothing was learned has language ``und``, score 0
    and is rejected. Columns of the same names are replaced.
    """
    documents = documents.drop("lang_pred", "score", "rejected")
    return map_texts(documents, _nearest(model, least_score, full_length),
                     with_fields(documents, "lang_pred string, score double, rejected boolean"), rows=SLICE_ROWS)
