"""Licence notices in texts, found by their rarest words.

Each template (the words of a notice) is indexed by its rarest words and their
places in it. Where a text holds such a word, the template would have to begin
so many words earlier; places on which the rare words of a template agree are
looked at closely. A notice counts if its key phrase stands there in full and
most of its other words do too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emojitally.llm.words import ALPHANUMERIC, Words, columns_of, map_texts, slices, split_words, with_fields, \
    word_hashes


@dataclass(frozen=True)
class Template:
    """A notice in lower case; ``key`` is the phrase in it that must stand in full."""

    label: str
    words: str
    key: str


def phrase(label: str, words: str) -> Template:
    return Template(label, words, words)


#: Creative Commons licences: label and the name that stands between "creative commons" and the version.
CREATIVE_COMMONS = {
    "cc-by": "attribution", "cc-by-sa": "attribution sharealike", "cc-by-nc": "attribution noncommercial",
    "cc-by-nd": "attribution noderivatives", "cc-by-nc-sa": "attribution noncommercial sharealike",
    "cc-by-nc-nd": "attribution noncommercial noderivatives",
}
#: Licence identifiers of the SPDX list and their labels here.
SPDX = {
    "MIT": "mit", "Apache-2.0": "apache-2", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl",
    "AGPL-3.0": "agpl", "MPL-1.1": "mpl-1", "MPL-2.0": "mpl-2", "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-ND-4.0": "cc-by-nd",
    "CC-BY-NC-SA-4.0": "cc-by-nc-sa", "CC-BY-NC-ND-4.0": "cc-by-nc-nd",
}

#: Short notices of common licences, as they appear in source files and on pages. A key phrase holds all that
#: tells its licence from its relatives.
NOTICES = (
    Template("gpl-2", "licensed under the gnu general public license version 2",
             "gnu general public license version 2"),
    Template("gpl-3", "licensed under the gnu general public license version 3",
             "gnu general public license version 3"),
    *(Template(f"gpl-{version}", "under the terms of the gnu general public license as published by the free software "
               f"foundation either version {version} of the license or at your option any later version",
               f"gnu general public license as published by the free software foundation either version {version}")
      for version in (2, 3)),
    Template("lgpl", "under the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "under the gnu affero general public license", "gnu affero general public license"),
    *(phrase(f"mpl-{version[0]}", f"mozilla public license {word}{version}")
      for version in ("1 1", "2 0") for word in ("", "v ", "version ")),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "free of charge to any person obtaining a copy"),
    *(phrase(label, f"creative commons {name} {end}") for label, name in CREATIVE_COMMONS.items()
      for end in ("4 0", "3 0", "2 5", "2 0", "license")),
    *(phrase(label, f"spdx license identifier {name.lower().replace('-', ' ').replace('.', ' ')}")
      for name, label in SPDX.items()),
)


def _text_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    return words, word_hashes(words)


def _hashes(words: str) -> np.ndarray:
    return _text_words(pa.array([words]))[1]


def word_rarity(documents: DataFrame, templates: tuple[Template, ...]) -> dict[int, float]:
    """The IDF over all documents of each word that a template holds, by the word's hash."""
    known = np.unique(np.concatenate([_hashes(template.words) for template in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding = 0, np.zeros(len(known), np.int64)
        for batch in batches:
            for piece in slices(batch):
                words, hashes = _text_words(piece.column("text"))
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                same = known[place] == hashes
                pairs = np.unique(words.owner()[same] * len(known) + place[same])
                holding += np.bincount(pairs % len(known), minlength=len(known))
                total += len(piece)
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(-1, len(known))),
                                          "n": pa.array(np.append(total, holding))})

    rows = (documents.select("text").mapInArrow(count, "word long, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).collect())
    found = {row["word"]: row["n"] for row in rows}
    return {int(word): float(np.log((1 + found.get(-1, 0)) / (1 + found.get(i, 0)))) for i, word in enumerate(known)}


@dataclass
class LicenseIndex:
    """Templates as hashes, and the postings of their rarest words: word, template, place in it."""

    templates: tuple[Template, ...]
    hashes: list[np.ndarray]
    keys: list[tuple[int, int]]
    rare: list[int]
    words: np.ndarray
    template: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, templates: tuple[Template, ...], rarity: dict[int, float], rare: int = 2) -> LicenseIndex:
        hashes = [_hashes(template.words) for template in templates]
        keys = []
        for template, own in zip(templates, hashes, strict=True):
            key = _hashes(template.key)
            keys.append(next((i, i + len(key)) for i in range(len(own)) if np.array_equal(own[i:i + len(key)], key)))
        postings = [(int(own[place]), number, place) for number, own in enumerate(hashes)
                    for place in sorted(range(*keys[number]), key=lambda i, own=own: -rarity[int(own[i])])[:rare]]
        words, template, place = zip(*sorted(postings), strict=True)
        return cls(templates, hashes, keys, [sum(t == i for t in template) for i in range(len(templates))],
                   np.array(words, np.uint64), np.array(template), np.array(place))

    def find(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Template, first word (numbered through all texts) and share of words in place of each notice found."""
        low = np.searchsorted(self.words, hashes, "left")
        count = np.searchsorted(self.words, hashes, "right") - low
        at = np.repeat(np.arange(len(hashes)), count)
        posting = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        template, start = self.template[posting], at - self.place[posting]
        text = np.searchsorted(words.first, at, "right") - 1
        votes, agreeing = np.unique(np.stack([template, start, text], 1), axis=0, return_counts=True)
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for number, own in enumerate(self.hashes):
            mine = votes[(votes[:, 0] == number) & (agreeing == self.rare[number])]
            places = mine[:, 1:2] + np.arange(len(own))
            inside = (places >= words.first[mine[:, 2]][:, None]) & (places < words.first[mine[:, 2] + 1][:, None])
            same = inside & (hashes[np.clip(places, 0, max(0, len(hashes) - 1))] == own) if len(mine) else inside
            whole = same[:, slice(*self.keys[number])].all(1)
            begin = mine[whole, 1] + self.keys[number][0]
            found.append((np.full(len(begin), number), begin, same.mean(1)[whole]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _scan(index: LicenseIndex, phrases: int, least_share: float):
    labels = np.array([template.label for template in index.templates], object)

    def run(batch: pa.RecordBatch) -> dict:
        words, hashes = _text_words(batch.column("text"))
        template, at, share = index.find(words, hashes)
        text = np.searchsorted(words.first, at, "right") - 1
        out = {name: [] for name in ("n_base", "first_word", "last_word", "base_labels", "labels", "score")}
        order = np.argsort(text, kind="stable")
        edges = np.searchsorted(text[order], np.arange(len(batch) + 1))
        for row, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
            mine = order[low:high]
            base, good = mine[template[mine] < phrases], mine[share[mine] >= least_share]
            starts = at[base] - words.first[row]
            out["n_base"].append(len(base))
            out["first_word"].append(int(starts.min()) if len(base) else None)
            out["last_word"].append(int(starts.max()) if len(base) else None)
            out["base_labels"].append(",".join(sorted(set(labels[template[base]]))))
            out["labels"].append(",".join(sorted(set(labels[template[good]]))))
            out["score"].append(float(share[good].max(initial=0)))
        kinds = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}
        return {**columns_of(batch), "n_words": pa.array(np.diff(words.first)),
                **{name: pa.array(column, kinds.get(name, pa.int64())) for name, column in out.items()}}

    return run


def scan_licenses(documents: DataFrame, phrases: tuple[Template, ...], notices: tuple[Template, ...] = NOTICES,
                  least_share: float = 0.6) -> DataFrame:
    """All columns of the documents, then what their texts say about licences.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: at how many places
    one of ``phrases`` stands, and where the first and last begin (from 0, null
    without one); ``base_labels``: their labels; ``labels``: these and the labels
    of ``notices`` of which a share of ``least_share`` words is in place around
    the key phrase; ``score``: the largest such share, 1 for a phrase. Labels are
    distinct, sorted and joined by commas. A null text counts as empty. Columns
    of the same names are replaced.
    """
    fields = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double")
    documents = documents.drop(*[field.split()[0] for field in fields.split(", ")])
    templates = (*phrases, *notices)
    index = LicenseIndex.build(templates, word_rarity(documents, templates))
    return map_texts(documents, _scan(index, len(phrases), least_share), with_fields(documents, fields))
