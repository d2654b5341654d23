"""Language profiles against their definition, run by run, and small texts with known answers."""

import random
import tracemalloc

import numpy as np

from stagemart.llm.language_id import SIZE, UNKNOWN, identify, learn_prototypes, text_vectors

# Made up for the test.
ENGLISH = ["the cat and the dog", "this is the end of that", "then they went there with the others"]
GERMAN = ["der Hund und die Katze", "das ist nicht der Weg", "ich habe ein Buch und einen Stift"]


def test_vectors_follow_the_definition():
    texts = ["The cat, the CAT!", None, "", "12 34", "é ß中文 a", "a\nb  c", "the " * 500]
    letter = lambda c: np.random.default_rng([7, ord(c)]).integers(0, 2, SIZE) * 2 - 1 if c.isalpha() else np.ones(SIZE)
    for text, found in zip(texts, text_vectors(texts)):
        total, padded = np.zeros(SIZE), f" {(text or '').lower()} "
        for a, b, c in zip(padded, padded[1:], padded[2:]):
            if b.isalpha():
                total += np.roll(letter(a), 2) * np.roll(letter(b), 1) * letter(c)
        assert np.allclose(found, total / max(np.linalg.norm(total), 1), atol=1e-5)


def test_languages_of_small_texts(spark):
    known = [*[(t, "en") for t in ENGLISH], *[(t, "de") for t in GERMAN], ("no language", None), (None, "en")]
    docs = spark.createDataFrame([(i, *k) for i, k in enumerate(known)], "doc_id long, text string, lang string")
    learned = learn_prototypes(docs)
    assert learned[0] == ["de", "en"]
    asked = spark.createDataFrame([(1, "the other dog and that cat"), (2, "der Weg und das Buch"), (3, None), (4, "12 !"), (None, "the")], "doc_id long, text string")
    found = {r.doc_id: r for r in identify(asked, *learned).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, None)] == ["en", "de", UNKNOWN, UNKNOWN, "en"]
    assert found[3].score == 0 and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify(asked, *learn_prototypes(docs.limit(0))).collect()} == {UNKNOWN}


def test_memory_of_a_slice_of_texts_is_bounded():
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefgh ", k=20_000)) for _ in range(200)]  # made-up letters
    tracemalloc.start()
    vectors = text_vectors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
    assert np.array_equal(vectors[77], text_vectors(texts[77:78])[0])


def test_many_different_runs_take_little_memory():
    letters = np.random.default_rng(1).choice(list("abcdefghijklmnopqrstuvwxyz "), (500, 4000))  # made up for the test
    tracemalloc.start()
    text_vectors(["".join(row) for row in letters])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
