"""Stages of the corpus pipeline on small corpora with known answers. All texts are made up for the test."""

import random

from corpus_pipeline import STAGES, one_of_each_group, run, with_language, without_benchmarks

SCHEMA = "doc_id long, text string, lang string"


def sentences(words, n, draw):
    return " ".join(draw.choice(words.split()) for _ in range(n))


def test_texts_in_no_known_language_go(spark):
    draw = random.Random(2)
    english = "the cat and dog went there with other things that they had found in this house of their mother"
    german = "der Hund und die Katze gingen nicht in das Haus von einer Frau mit dem Buch ich habe einen Stift"
    rows = [(i, sentences(english if i % 2 else german, 60, draw), "en" if i % 2 else "de") for i in range(400)]
    foreign = sentences("кошка собака пошли вместе дом бабушки чтобы есть суп", 60, draw)
    odd = [(900, foreign, None), (None, foreign + " дом", None), (901, "12 34", "en"), (902, "the cat", None), (1, "56 78", None)]
    kept = {(r.doc_id, r.text) for r in with_language(spark, spark.createDataFrame([*rows, *odd], SCHEMA), "").collect()}
    assert not kept & {(i, t) for i, t, _ in odd if i != 902}
    assert (902, "the cat") in kept and len(kept & {(i, t) for i, t, _ in rows}) >= 396


def test_texts_stay_without_any_language_to_learn(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "12 34", None), (None, "кошка", None)], SCHEMA)
    assert {r.text for r in with_language(spark, docs, "").collect()} == {"the cat", "кошка"}


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    a, b, c, d = texts
    rows = [(1, a), (1, a), (None, b), (None, b), (5, c), (7, c), (7, d), (8, None), (9, None)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], SCHEMA)
    kept = sorted(((r.doc_id, r.text) for r in one_of_each_group(spark, docs, "").collect()), key=str)
    assert kept == sorted([(1, a), (None, b), (5, c), (7, d), (8, None), (9, None)], key=str)


def test_loud_and_repetitive_texts_keep_their_language(spark):
    draw = random.Random(3)
    english = "the cat and dog went there with other things that they had found in this house of their mother"
    rows = [(i, sentences(english, 60, draw), "en") for i in range(100)]
    rows += [(200, sentences(english, 60, draw).upper(), "en"), (201, "found that mother " * 40, None)]
    assert with_language(spark, spark.createDataFrame(rows, SCHEMA), "").count() == len(rows)


def test_benchmark_texts_go_by_row(spark, tmp_path):
    item = " ".join(f"item{i}" for i in range(40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak, clean = f"before {item} after", " ".join(f"clean{i}" for i in range(40))
    docs = spark.createDataFrame([(None, leak, 1), (None, clean, 2), (3, leak, 3), (3, clean, 4), (4, None, 5)], "doc_id long, text string, row_key int")
    assert sorted(r.row_key for r in without_benchmarks(spark, docs, str(tmp_path)).collect()) == [2, 4, 5]


def test_all_stages_on_odd_rows(spark, tmp_path):
    draw = random.Random(4)
    english = "the cat and dog went there with other things that they had found in this house of their mother"
    texts = [sentences(english, 50, draw) for _ in range(12)]
    item = sentences("what is the name of a large river in that country and how long", 40, draw)
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1], None, None, None), (2, texts[3] + " more", "en", "web", 1), (None, item, "en", "web", 2), (50, None, "en", "web", 0)]
    spark.createDataFrame(rows, SCHEMA + ", source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = run(spark, str(tmp_path)).collect()
    assert [name for name, _ in STAGES] == ["language", "near_copies", "benchmarks", "secrets", "encoding"]
    # Text 3 goes for its near copy, which has the smaller id 2.
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 2, *range(4, 12)] and all(r.ids for r in found)
