import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, group string, row_key string"


def test_stages_keep_clean_texts_and_act_on_the_others(spark, scratch):
    rng = random.Random(6)  # texts made up for the test from invented words

    def text(size=150):
        return " ".join("".join(rng.choices(["ba", "ke", "mo", "ti", "su"], k=4)) for _ in range(size))

    item = text(30)
    rows = [(i, f"{text()}\nread more here", "aa", rng.choice(["s", "s", "t"])) for i in range(150)]
    copies = [(1000 + i, rows[i][1] + ".", "aa", "s") for i in range(20)]
    leaks = [(2000 + i, f"{text(20)} {item} {text(20)}", None, "t") for i in range(5)]
    odd = [(3000, None, "aa", None), (3001, "", None, "s"), (3002, "Совсем другой язык " * 50, None, "t"),
           (None, text(), "aa", None), rows[7], rows[7]]
    folder = f"{scratch}/tables"
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(*row, len(row[1] or ""), "clash", "clash") for row in rows + copies + leaks + odd],
                                 SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, folder)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = sorted((r.doc_id is None, r.doc_id) for r in docs.collect())
        assert docs.columns[:7] == ["doc_id", "text", "lang", "source", "n_chars", "group", "row_key"]
    clean = [*range(150), *range(1000, 1020), 7, 7, *range(2000, 2005)]
    assert kept["languages"] == kept["site lines"] == [*((False, i) for i in sorted(clean)), (True, None)]
    assert kept["near duplicates"] == [*((False, i) for i in [*range(150), *range(2000, 2005)]), (True, None)]
    assert kept["benchmark"] == [*((False, i) for i in range(150)), (True, None)]
    assert spark.read.parquet(f"{scratch}/site lines").filter("text like '%read more%'").count() == 0
    words = docs.selectExpr("sum(size(split(text, ' ')))").first()[0]
    assert abs(words - 1.5 * 151 * 150) < 600
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


OWN = ["score", "n_lines", "lang_pred", "rejected", "n_removed", "copy", "bits", "is_repeated", "leaked_key", "row", "at",
       "size"]


def write_tables(spark, folder, rows, items):
    """Tables whose documents have columns named like those that the stages use themselves."""
    frame = spark.createDataFrame([(*row, *OWN) for row in rows],
                                  f"doc_id long, text string, lang string, source string, {', '.join(f'`{c}` string' for c in OWN)}")
    frame.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_own_columns_stay_and_a_common_word_is_no_leak(spark, scratch):
    rng = random.Random(9)  # made-up words
    rows = [(i, f"the River {' '.join(rng.choices(['ba', 'ke', 'mo', 'ti', 'su', 'no', 'li'], k=60))}", "aa", "s")
            for i in range(40)] + [(40, f"{rows_end(rng)}\nRiver\n{rows_end(rng)}", "aa", "s")]
    write_tables(spark, f"{scratch}/tables", rows, [(1, "River")])
    kept = corpus_pipeline.run(spark, f"{scratch}/tables")
    assert kept.columns == ["doc_id", "text", "lang", "source", *OWN]
    found = kept.collect()
    assert {r.doc_id for r in found} == set(range(40))  # only a line of its own is the item
    assert all([r[name] for name in OWN] == OWN for r in found)


def rows_end(rng):
    return " ".join(rng.choices(["ba", "ke", "mo", "ti", "su", "no", "li"], k=30))


def test_texts_that_are_all_alike_leave_one(spark, scratch):
    write_tables(spark, f"{scratch}/tables", [(i, "The same few words.", "aa", "s") for i in range(5)], [(1, None)])
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{scratch}/tables").collect()} == {0}


def test_no_documents(spark, scratch):
    write_tables(spark, f"{scratch}/tables", [], [(1, "some item of the benchmark that nobody has")])
    assert corpus_pipeline.run(spark, f"{scratch}/tables").count() == 0
