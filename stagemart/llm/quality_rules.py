"""Quality rules: word and line counts, and the distance of a text's make-up from that of its language.

Each language has two reference histograms, summed over all its documents: classes of characters and common
words. A text is compared with every language by Jensen-Shannon distance and judged by the nearest. How far
the common words of running prose are from their reference depends on the language and on the length of the
text, so that limit is learned: texts far outside what is usual for their language and length are no prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagemart.llm.batches import map_texts
from stagemart.llm.words import column_bytes, split_words, windows
from stagemart.sources.store import shared_work_dir
from stagemart.sources.tables import scan_raw

# Common short words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it was for with be by this are from or as at "
    "der die das und ist von mit den zu ein nicht auf sich dem "
    "le la les de des et est que un une dans pour qui en "
    "el los las y por se del con para una es"
).split()
MIN_WORDS = 50
REPEAT_PERCENT = 50
CHARACTER_LIMIT = 0.25
FENCE = 1.5  # a word distance is too large this many quartile ranges above the upper quartile
LEAST_TEXTS = 20  # texts needed to learn a limit
_CLASSES = np.full(256, 6)  # letters outside ASCII
_CLASSES[:128] = 5  # symbols and control characters
_CLASSES[[*range(97, 123)]] = 0
_CLASSES[[*range(65, 91)]] = 1
_CLASSES[[*range(48, 58)]] = 2
_CLASSES[[0x20, *range(9, 14)]] = 3
_CLASSES[[ord(c) for c in ".,;:'\"?!()-"]] = 4
_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
N_CLASSES, N_WORDS = 7, len(COMMON_WORDS) + 1


def _sums(values: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(values)][cuts])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and histograms of every text."""
    data, offsets = column_bytes(texts)
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    exact = words.hashes()
    common = split_words(pa.array([" ".join(COMMON_WORDS)])).hashes(lower=True)
    order = np.argsort(common)
    place = np.minimum(np.searchsorted(common[order], hashes), len(common) - 1)
    kind = np.where(common[order][place] == hashes, place, len(common))
    row = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    letters = np.repeat(np.arange(len(texts)), np.diff(offsets))
    points = (data & 0xC0) != 0x80
    repeats, lines = [], []
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        _, at, count = np.unique(windows(exact[a:b], 3), return_inverse=True, return_counts=True)
        again = np.r_[count[at] > 1, False, False] if len(at) else np.zeros(2, bool)
        repeats.append(int((again | np.r_[False, again[:-1]] | np.r_[False, False, again[:-2]]).sum()))
    for text in texts.to_pylist():
        filled = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
        lines.append(len(filled) - len(set(filled)))
    return {
        "n_words": np.diff(words.rows),
        "word_chars": _sums(points & (_CLASSES[data] != 3), offsets),
        "n_symbols": _sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.array(lines, np.int64),
        "n_repeat_words": np.array(repeats, np.int64),
        "characters": np.bincount(letters * N_CLASSES + _CLASSES[data], minlength=len(texts) * N_CLASSES).reshape(-1, N_CLASSES),
        "words": np.bincount(row * N_WORDS + kind, minlength=len(texts) * N_WORDS).reshape(-1, N_WORDS),
    }


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from a reference histogram."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    m = (p + q) / 2

    def part(x):
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(m > 0, m, 1)), 0).sum(1)

    return np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def learn_references(docs: DataFrame) -> dict[str, np.ndarray]:
    """One histogram (character classes, then common words) for each language of ``docs(doc_id, text, lang)``."""

    def make():
        def run(batch):
            m = measure(batch.column("text"))
            counts = np.hstack([m["characters"], m["words"]])
            lang = np.array(batch.column("lang").to_pylist(), dtype=object).astype(str)
            names = np.unique(lang)
            return {"lang": names.tolist(), "counts": [counts[lang == n].sum(0) for n in names]}

        return run

    sums = map_texts(docs.where("lang is not null"), "lang string, counts array<long>", make, "lang")
    total = F.array(*[F.sum(F.col("counts")[i]) for i in range(N_CLASSES + N_WORDS)])
    return {r.lang: np.array(r.total) for r in sums.groupBy("lang").agg(total.alias("total")).collect()}


def compare(docs: DataFrame, references: dict[str, np.ndarray]) -> DataFrame:
    """Counts, ``base_failed``, the nearest language and the distances from it for every row of ``docs(doc_id, text)``."""
    names = list(references)

    def make():
        def run(batch):
            m = measure(batch.column("text"))
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > REPEAT_PERCENT * m["n_words"])
            far, language = np.zeros((len(failed), 2)), [None] * len(failed)
            if references:
                by_language = np.stack(
                    [np.stack([distance(m["characters"], r[:N_CLASSES]), distance(m["words"], r[N_CLASSES:])], 1) for r in references.values()]
                )
                nearest = by_language.sum(2).argmin(0)
                far = by_language[nearest, np.arange(len(failed))]
                language = [names[i] for i in nearest]
            counts = {c: m[c].astype(np.int64) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
            language = pa.array(language, pa.string())
            return {"doc_id": batch.column("doc_id"), **counts, "base_failed": failed, "language": language, "character_distance": far[:, 0], "word_distance": far[:, 1]}

        return run

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs, f"doc_id long, {counts}, base_failed boolean, language string, character_distance double, word_distance double", make)


def word_limits(compared: DataFrame) -> DataFrame:
    """``language, length, word_limit``: the largest usual word distance for each language and class of length.

    Only texts that pass the base rules count. A class of few texts takes the limit of the next shorter class
    that has enough, as distances shrink with length; where there is none, the limit is NULL.
    """
    # Rounded distances have few values, so exact quartiles need little memory.
    quartiles = F.percentile(F.round("word_distance", 3), F.array(F.lit(0.25), F.lit(0.75)))
    found = compared.where("not base_failed and language is not null").groupBy("language", "length").agg(quartiles.alias("q"), F.count("*").alias("n"))
    own = F.when(F.col("n") >= LEAST_TEXTS, F.col("q")[1] + FENCE * (F.col("q")[1] - F.col("q")[0]))
    shorter = Window.partitionBy("language").orderBy("length")
    return found.select("language", "length", F.last(own, ignorenulls=True).over(shorter).alias("word_limit"))


def judge(docs: DataFrame, references: dict[str, np.ndarray]) -> DataFrame:
    """Counts, distances and verdict for every row of ``docs(doc_id, text)``.

    ``base_failed``: fewer than 50 words, or more than half of them in repeated runs of three. ``kept``:
    not failed, and both distances from the nearest language within their limits; that of words is learned from
    ``docs``. Texts under 50 words are too short for distances and fail already. A NULL text has no words.
    Without references only the counts judge.
    """
    shared_work_dir(docs.sparkSession)
    length = F.floor(2 * F.log2(F.greatest("n_words", F.lit(1)))).alias("length")
    compared = compare(docs, references).select("*", length).checkpoint()
    near = (F.col("character_distance") <= CHARACTER_LIMIT) & F.coalesce(F.col("word_distance") <= F.col("word_limit"), F.lit(True))
    judged = compared.join(F.broadcast(word_limits(compared)), ["language", "length"], "left").withColumn("kept", ~F.col("base_failed") & near)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "character_distance", "word_distance")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on each of ``documents``, against references from all of them."""
    docs = scan_raw(spark, folder, "documents")
    return judge(docs, learn_references(docs))
