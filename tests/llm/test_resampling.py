"""Importance resampling against its definition over small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from stagemart.llm.resampling import importance_ranks, select_key

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_definition(rows, target, percent, longest, buckets, least):
    def features(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [crc32(r.encode()) % buckets for r in runs]

    found = [(i, *features(text)) for i, text in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    up, down = sum(s.values()) + buckets, sum(t.values()) + buckets
    out = []
    for i, n, f in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * up / ((s[b] + 1) * down))) for b in f)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    able = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): k for k, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted(((*r[:4], ranks.get(id(r))) for r in out), key=str)


def made_up_rows():
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["Alpha", "beta", "été", "7x", "gamma-ray", "d"]) for _ in range(rng.choice([3, 25, 90])))) for i in range(300)]
    return [*rows, (900, None), (901, ""), (902, "beta " * 40_000), (None, "alpha beta " * 30), rows[4], rows[4], rows[5]]


def test_ranks_match_their_definition(spark):
    rows, target = made_up_rows(), ["alpha ALPHA 7x", None, "", "gamma ray été"]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, rank string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent, few in ((1, 10, 4096), (1, 30, 3), (2, 50, 0), (1, 100, 1), (1, 0, 1)):
        found = importance_ranks(docs, wanted, percent, longest, 1000, 20, few=few).collect()
        assert sorted(map(tuple, found), key=str) == by_definition(rows, target, percent, longest, 1000, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two " * 20)], "doc_id long, text string")
    assert importance_ranks(docs.limit(0), docs).collect() == []
    assert [r["rank"] for r in importance_ranks(docs, docs.limit(0), percent=100).collect()] == [1]


def test_every_key_can_be_selected(spark):
    rng = random.Random(1)
    keys = sorted((rng.randrange(4), rng.randrange(9)) for _ in range(60))
    table = spark.createDataFrame(keys, "high long, low long").repartition(4).cache()
    for nth in (1, 2, 17, 30, 59, 60):
        assert select_key(table, nth, few=0) == keys[nth - 1]
