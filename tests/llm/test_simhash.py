"""SimHash fingerprints and their groups against brute force."""

import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from stagemart.llm.simhash import fingerprint, linked_groups, near_copies
from stagemart.llm.word_blocks import BLOCK_BYTES


def by_definition(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_definition(values, bits=2):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_follow_their_definition():
    long = "lorem Ipsum\tdolor sit amet é " * (BLOCK_BYTES // 20)
    for text in [None, "", " \n", "One", "one  TWO", "one two three", "a b c d e f\x0bg h i", "é É ü x y z", long]:
        assert fingerprint(text) == by_definition(text)


def test_groups_of_points_match_brute_force():
    rng = random.Random(7)
    values = set()
    for _ in range(40):  # clusters of points that drift apart bit by bit
        value = rng.getrandbits(64)
        for _ in range(rng.choice([1, 3, 60])):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4])))
            values.add(value)
    values = sorted(values)
    expected = groups_by_definition(values)
    found = linked_groups(np.array(values, np.uint64), np.ones(len(values), bool), 2, leaf=8)
    assert len(set(zip(expected, found.tolist()))) == len(set(expected)) == len(set(found.tolist()))


def test_near_copies_match_brute_force(spark):
    # Invented texts: copies, near copies, NULLs, texts without words, repeated rows and a NULL id.
    rng = random.Random(11)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    rows = [(i, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.choice([2, 30, 200])))) for i in range(100, 300)]
    for i in range(300, 500):
        near = list(base)
        for _ in range(rng.choice([0, 1, 2, 4, 12])):
            near[rng.randrange(400)] = f"x{rng.randrange(999)}"
        rows.append((i, " ".join(near)))
    rows += [(7, None), (8, ""), (9, " \t"), rows[0], (None, rows[5][1]), (None, "alone in the world")]
    values = [by_definition(t) for _, t in rows]
    group = groups_by_definition(values)
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted(((r[0], v, ids[g]) for r, v, g in zip(rows, values, group)), key=str)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, fingerprint long, n long").repartition(3)
    found = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_copies(docs).collect()]
    assert sorted(found, key=str) == expected
    assert near_copies(docs.limit(0)).collect() == []
