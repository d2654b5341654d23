"""Near-copy groups and repeated spans against brute force over small made-up texts."""

import hashlib
import random
import re

import numpy as np

from stagemart.llm.ngram_join import CROWD, link_blocks, parities, similar_groups
from stagemart.llm.repeated_spans import remove_repeated_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Invented texts: copies, near copies, a shared passage, odd white space, NULLs and empty texts."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    passage, base = words(70), words(300)
    rows = [(i, " ".join(words(rng.choice([3, 40, 120, 400])))) for i in range(30)]
    for i in range(30, 60):
        near = list(base)
        for _ in range(rng.choice([0, 1, 5, 9, 14])):
            near[rng.randrange(300)] = "x%d" % rng.randrange(99999)
        rows.append((i, " ".join(near)))
    for i in range(60, 75):
        rows.append((i, " ".join(words(60) + passage[: rng.randrange(45, 70)] + words(60))))
    rows += [(80, None), (81, ""), (82, " \n\t "), (83, "One two"), (84, "one  TWO"), (85, "é" * 3000), (86, "a " * 500), (87, "a " * 90)]
    rows += [(88, " one  b"), rows[3], (None, rows[4][1])]
    return rows


def test_similar_groups_match_brute_force(spark):
    rows = made_up_rows()
    fold = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    sets = []
    for _, text in rows:
        w = WORD.findall(fold(text))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], len(s), ids[g] if s else r[0]) for r, s, g in zip(rows, sets, group)), key=str)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for crowd in (CROWD, 0):  # pairs listed one by one, and all keys compared in blocks
        assert sorted(map(tuple, similar_groups(docs, crowd=crowd).collect()), key=str) == expected


def test_pairs_are_ruled_out_by_parity_before_whole_sets_are_compared():
    """Made-up sets that all share one n-gram: the links are those of brute force, and few pairs get past the parity bits."""
    rng = np.random.default_rng(3)
    sets = [np.r_[rng.integers(1, 1 << 63, 99), 7].astype(np.uint64) for _ in range(150)]
    for near in (10, 11, 12, 40):  # 11 of 100 n-grams replaced leave a similarity of 80 %, 12 less
        sets.append(np.r_[rng.integers(1, 1 << 63, near).astype(np.uint64), sets[near][near:]])
    similar = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))}
    bits = parities(sets)
    unequal = np.bitwise_count(bits[:, None] ^ bits[None]).sum(2)
    differ = np.array([[len(np.setxor1d(a, b)) for b in sets] for a in sets])
    assert (unequal <= differ).all() and (np.triu(unequal <= 200 // 9, 1).sum() <= len(similar) + 2)
    both = sets + sets
    a, b = link_blocks(both, np.arange(len(both)) < len(sets), np.r_[: len(sets), : len(sets)], 80)
    assert len(similar) == 2 and {tuple(sorted((i, j - len(sets)))) for i, j in zip(a.tolist(), b.tolist())} == similar


def test_repeated_spans_match_brute_force(spark):
    rows = made_up_rows()
    first = {}
    for doc, text in rows:
        w = WORD.findall(text or "")
        for i in range(len(w) - 49):
            if doc is not None:
                key = tuple(w[i : i + 50])
                first[key] = min(doc, first.get(key, doc))
    expected = []
    for doc, text in rows:
        w = WORD.findall(text or "")
        gone = set()
        for i in range(len(w) - 49):
            if doc is not None and first[tuple(w[i : i + 50])] < doc:
                gone.update(range(i, i + 50))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeated_spans(docs).drop("kept_text").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, component long, paths int")
    assert similar_groups(docs).collect() == []
    assert remove_repeated_spans(docs).collect() == []
