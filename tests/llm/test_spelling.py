"""Spelling variants against brute force over small made-up word lists."""

import random

from stagemart.llm.spelling import count_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_definition(words: dict[str, int], ratio: int) -> list[tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= ratio * words[w] else None
    out = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, len(near[w]), words[form[w]] if form[w] else None))
    return sorted(out)


def made_up_words() -> dict[str, int]:
    """Invented words of few letters, so that many are near, with chains of forms and ties."""
    rng = random.Random(3)
    words = {"received": 1000, "recieved": 3, "receved": 100, "receve": 9, "recevd": 10, "éééééééé": 50, "éééééééè": 5, "a": 4, "b": 40, "ab": 400}
    for _ in range(700):
        words.setdefault("".join(rng.choice("abcé") for _ in range(rng.choice([1, 2, 3, 7, 8, 9]))), rng.choice([1, 2, 20, 200, 2000]))
    return words


def test_variants_match_brute_force(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w, n, "x") for w, n in words.items()], "word string, n long, key string").repartition(3)
    for parts in (3, 5):
        assert sorted(map(tuple, spelling_variants(table, parts=parts).collect())) == by_definition(words, 10)


def test_odd_words(spark):
    table = spark.createDataFrame([(None, 5), ("", 7), ("z" * 5000, 1), ("z" * 4999, 10)], "word string, n long")
    found = {r.word: (r.form, r.root, r.n_near) for r in spelling_variants(table).collect()}
    assert found == {None: (None, None, 0), "": (None, "", 0), "z" * 5000: ("z" * 4999, "z" * 4999, 1), "z" * 4999: (None, "z" * 4999, 1)}
    assert spelling_variants(table.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Übermut, übermut MACHINE machine1machines", None, "", "machine " * 50_000, "short words", "été×÷étés"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate([*texts, texts[0]])], "text string, n long")
    assert {r.word: r.n for r in count_words(docs).collect()} == {
        "Übermut": 2, "übermut": 2, "machine": 50_004, "machines": 2, "été×÷étés": 1,
    }
