"""Grouping spelling variants: words that differ in one letter, the rare ones led back to the common one.

A word's letters, with repeats, are a binary vector: the second ``e`` is a dimension of its own. One letter
replaced changes two dimensions, one letter inserted or deleted changes one. The dimensions are dealt into
parts, so some parts stay equal, and every choice of enough parts is a signature: near words agree in at least
one. One edit also leaves the first or the last half of a word alone, which joins the signature. Words
that share a signature meet in an equi-join and are compared there.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stagemart.llm.batches import slices
from stagemart.sources.store import shared_work_dir

LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10  # how many times as common a word must be to count as the right form of another
PARTS = 3
_FLUSH = 200_000
_LETTERS = "a-zÀ-ÿ"  # after folding A-Z


def fold(text: str | None) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return (text or "").encode().lower().decode()


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n``: how often each run of Latin letters, A-Z folded, stands in the texts of ``docs(text)``."""
    runs = re.compile(f"[{_LETTERS}]{{{least_letters},}}")

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch) if len(batch) else ():
                for text in part.column("text"):
                    seen.update(runs.findall(fold(text.as_py())))
                if len(seen) > _FLUSH:
                    yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pa.RecordBatch.from_pydict({"word": list(seen), "n": list(seen.values())})

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def signatures(word: str, parts: int = PARTS) -> list[int]:
    """Keys of which two words share at least one when a single edit turns one into the other.

    Words of equal length differ in two dimensions and so in at most two parts; words whose lengths differ by one
    differ in one dimension. The two cases have keys of their own, named by the shorter length.
    """
    out, letters = [], sorted(word)
    for length, differ in ((len(word), 2), (len(word), 1), (len(word) - 1, 1)):
        number = parts - 2 + differ  # as many parts are left equal in each case
        dealt, last, repeat = [""] * number, "", 0
        for letter in letters:
            repeat = repeat + 1 if letter == last else 0
            dealt[(ord(letter) + repeat) % number] += letter
            last = letter
        half = length // 2
        for end in ("<" + word[:half], ">" + word[len(word) - half :]):
            for chosen in combinations(range(number), number - differ):
                key = f"{differ} {length} {end} {chosen} {' '.join(dealt[i] for i in chosen)}"
                out.append(xxh64_intdigest(key) - (1 << 63))
    return out


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """All pairs ``(a, a_n, b, b_n)`` of distinct ``words(word, n)`` that one edit apart, each pair once."""

    def sign(batches):
        for batch in batches:
            found = [signatures(w, parts) for w in batch.column("word").to_pylist()]
            rows = pa.array([i for i, keys in enumerate(found) for _ in keys], pa.int64())
            keys = pa.array([k for keys in found for k in keys], pa.int64())
            yield pa.RecordBatch.from_arrays([keys, batch.column("word").take(rows), batch.column("n").take(rows)], ["key", "word", "n"])

    signed = words.select("word", "n").mapInArrow(sign, "key long, word string, n long")
    a, b = (signed.select("key", F.col("word").alias(s), F.col("n").alias(f"{s}_n")) for s in "ab")
    return a.join(b, "key").where("a < b and levenshtein(a, b, 1) = 1").select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(words: DataFrame, ratio: int = RATIO, parts: int = PARTS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words(word, n)``, whose words are distinct.

    ``n_near`` counts the words one inserted, deleted or replaced letter away. The most common of them (ties:
    the first in code-point order) is the word's ``form`` if it is at least ``ratio`` times as common, else NULL.
    ``root`` follows forms to the last. A NULL or empty word is near to none. Other columns are ignored.
    """
    shared_work_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    pairs = near_words(words.where("length(word) > 0"), parts)
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    best = pairs.select(both.alias("p")).select("p.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    found = words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.order") >= ratio * F.col("n"), -F.col("best.order")))
    found = found.select("word", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    found = found.checkpoint()
    # Each step of a chain is ``ratio`` times as common as the one before, so chains are short and have no rings.
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
