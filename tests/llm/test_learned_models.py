"""Language and toxicity models, on texts made up for the test from invented words."""

import random

from pyspark.sql import functions as F

from emojitally.llm.holdout import held_out
from emojitally.llm.languages import identify_languages, learn_languages
from emojitally.llm.toxicity import learn_toxicity, score_toxicity

SYLLABLES = {"aa": ["ba", "ke", "mo", "ti"], "bb": ["schu", "ver", "ung", "ich"], "cc": ["çé", "oui", "eau", "lle"]}
SCHEMA = "doc_id long, text string, lang string, score string, rejected string"


def sentence(rng, lang, size=8):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3]))) for _ in range(size))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = rng.choice(sorted(SYLLABLES))
        text = ". ".join(sentence(rng, lang) for _ in range(rng.choice([1, 3, 30])))
        rows.append((i, text.upper() if i % 7 == 0 else text, lang if i % 10 else rng.choice([None, "aa"])))
    odd = [(900, None, "aa"), (901, "", None), (902, "12 !? 3", "bb"), (903, "Это совсем другой язык. " * 30, None),
           (904, sentence(rng, "bb", 60_000), None), (None, rows[1][1], rows[1][2])]
    frame = spark.createDataFrame([(*row, "clash", "clash") for row in rows + odd], SCHEMA)
    model = learn_languages(frame.filter(~held_out("doc_id")).filter("doc_id < 900"), sample=60)
    found = {r.doc_id: r for r in identify_languages(frame, model).collect()}
    assert set(next(iter(found.values())).asDict()) == {"doc_id", "text", "lang", "score", "rejected", "lang_pred"}
    tested = [r.doc_id for r in frame.filter(held_out("doc_id") & (F.col("doc_id") < 900)).collect()]
    truth = {i: max(SYLLABLES, key=lambda lang: sum(text.lower().count(s) for s in SYLLABLES[lang]))
             for i, text, _ in rows}
    assert len(tested) > 60 and sum(found[i].lang_pred == truth[i] for i in tested) >= 0.98 * len(tested)
    assert not any(found[i].rejected for i in tested)
    for i in (900, 901, 902):
        assert (found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0, True)
    assert found[903].rejected and found[903].lang_pred in SYLLABLES
    assert found[904].lang_pred == "bb" and not found[904].rejected


def test_nothing_to_learn_languages_from(spark):
    frame = spark.createDataFrame([(1, "words", None, "", "")], SCHEMA)
    row = identify_languages(frame, learn_languages(frame)).first()
    assert (row.lang_pred, row.rejected) == ("und", True)
    assert identify_languages(frame.limit(0), learn_languages(frame.limit(0))).count() == 0


def test_toxicity_finds_held_out_texts_and_their_sentences(spark):
    rng = random.Random(4)
    insults = ["grumbo", "snarkel", "vettlix"]  # invented, with varying endings
    rows, labels = [], []
    for i in range(1500):
        sentences = [sentence(rng, "aa") for _ in range(rng.choice([1, 5, 40]))]
        toxic = rng.random() < 0.2
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] = f"{sentences[at]} {rng.choice(insults)}{rng.choice(['', 'en', 'ung'])} mo"
        rows.append((i, ". ".join(sentences), None, "clash", "clash"))
        labels.append((i, int(toxic)))
    odd = [(2000, None), (2001, ""), (2002, "?!"), (None, rows[0][1]), (2003, "ba ke. " * 20_000)]
    frame = spark.createDataFrame(rows + [(*row, None, "clash", "clash") for row in odd], SCHEMA)
    table = spark.createDataFrame([*labels, (2000, None), (None, 1), labels[0]], "doc_id long, toxic int")
    model = learn_toxicity(frame.filter(~held_out("doc_id")), table.filter(~held_out("doc_id")))
    found = {r.doc_id: r for r in score_toxicity(frame, model).collect()}
    tested = [r.doc_id for r in table.filter(held_out("doc_id") & (F.col("doc_id") < 2000)).collect()]
    truth = dict(labels)
    assert sum((found[i].score >= 0.3) == truth[i] for i in tested) >= 0.97 * len(tested)
    caught = [found[i] for i in tested if truth[i] and found[i].score >= 0.3]
    assert caught and all(any(word in line for line in r.offending for word in insults) for r in caught)
    assert all(len(r.offending) == 1 for r in caught)
    assert [found[i].score for i in (2000, 2001, 2002)] == [0, 0, 0] and found[2003].score < 0.3


def test_nothing_to_learn_toxicity_from(spark):
    frame = spark.createDataFrame([(1, "some words", None, "", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(frame, learn_toxicity(frame, labels)).first().score < 0.3
    assert score_toxicity(frame.limit(0), learn_toxicity(frame, labels)).count() == 0


def test_texts_that_are_all_alike_have_a_language(spark):
    frame = spark.createDataFrame([(i, "The same words in every text.", "aa", "", "") for i in range(5)], SCHEMA)
    found = identify_languages(frame, learn_languages(frame)).collect()
    assert all((r.lang_pred, r.rejected) == ("aa", False) and r.score > 0.99 for r in found)


def test_toxicity_in_a_script_without_spaces(spark):
    rng = random.Random(5)  # sentences made up of random characters; one character stands for an insult
    letters = [chr(0x4E00 + i) for i in range(300)]
    rows = []
    for i in range(600):
        lines = ["".join(rng.choices(letters, k=12)) for _ in range(3)]
        if i % 4 == 0:
            lines[1] = lines[1][:5] + chr(0x5000) + lines[1][5:]
        rows.append((i, "。".join(lines) + "。", None, "", ""))
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = score_toxicity(frame, learn_toxicity(frame, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in found)
    assert all(len(r.offending) == 1 and chr(0x5000) in r.offending[0] for r in found if r.doc_id % 4 == 0)
