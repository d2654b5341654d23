"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. A run of three letters is bound by multiplying the vectors,
each shifted by its place; a text is the bundle (sum) of its runs. A language's prototype is the sum of
its texts' unit vectors, and a text gets the language whose prototype has the largest cosine, after what
all languages share is taken off.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.llm.batches import map_texts
from stagemart.sources.tables import scan_raw

SIZE = 1024
UNKNOWN = "und"
CHANCE = 3 / SIZE**0.5  # unrelated vectors have cosines of 0 with a deviation of 1 / sqrt(SIZE)
LEAST_LENGTH = 200  # characters below which a text says too little to be called foreign
_UNIT = 1_000_000  # unit vectors are summed as whole numbers, so that sums don't depend on their order
_RUNS = 1024  # runs and texts are multiplied in blocks of this many runs
_TEXTS = 256
_CHARACTERS = 1 << 19  # texts of more characters than this are taken in parts, which bounds a task's memory


def _letter_vectors(points: np.ndarray) -> np.ndarray:
    return np.stack([np.random.default_rng([7, int(p)]).integers(0, 2, SIZE) * 2 - 1 for p in points]).astype(np.float32)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """The unit vector of each text, all zeros where it has no letters."""
    if len(texts) > 1 and sum(len(t or "") for t in texts) > _CHARACTERS:
        half = len(texts) // 2
        return np.vstack([text_vectors(texts[:half]), text_vectors(texts[half:])])
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 1 for t in lowered])
    numbers = np.zeros(0x110000, np.int32)
    numbers[points] = 1
    known = np.flatnonzero(numbers)
    letter = np.array([chr(p).isalpha() for p in known])
    numbers[known] = np.where(letter, np.arange(1, len(known) + 1), 0)  # 0 is the gap between words
    index = numbers[points]
    keep = np.r_[True, (index[1:] > 0) | (index[:-1] > 0)]
    index, text = np.pad(index[keep], 1), np.pad(text[keep], 1)
    width = len(known) + 1
    if len(texts) > 1 and width**3 * len(texts) >= 1 << 63:  # so many letters that a run and its text don't fit one number
        half = len(texts) // 2
        return np.vstack([text_vectors(texts[:half]), text_vectors(texts[half:])])
    middle = np.flatnonzero(index[1:-1] > 0) + 1
    pairs = np.zeros(len(middle), np.int64)
    for place in (-1, 0, 1):
        pairs *= width
        pairs += index[middle + place]
    pairs *= len(texts)
    pairs += text[middle]
    pairs, counts = np.unique(pairs, return_counts=True)
    runs, row = np.divmod(pairs, max(len(texts), 1))
    new = np.diff(runs, prepend=-1) > 0
    runs, run = runs[new], np.cumsum(new) - 1
    out = np.zeros((len(texts), SIZE), np.float32)
    if not len(runs):
        return out
    vectors = np.vstack([np.ones((1, SIZE), np.float32), np.zeros((len(known), SIZE), np.float32)])
    vectors[1:][letter] = _letter_vectors(known[letter])
    for first in range(0, len(runs), _RUNS):
        a, b = np.searchsorted(run, [first, first + _RUNS])
        r = runs[first : first + _RUNS]
        bound = np.roll(vectors[r // width // width], 2, 1) * np.roll(vectors[r // width % width], 1, 1) * vectors[r % width]
        for low in range(0, len(texts), _TEXTS):
            here = np.flatnonzero((row[a:b] >= low) & (row[a:b] < low + _TEXTS)) + a
            table = np.zeros((min(_TEXTS, len(texts) - low), len(r)), np.float32)
            table[row[here] - low, run[here] - first] = counts[here]
            out[low : low + _TEXTS] += table @ bound
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1)


def learn_prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs(doc_id, text, lang)`` and their unit prototypes; rows without a language are left out.

    Only one vector for each language reaches the driver.
    """

    def make():
        def run(batch):
            vectors = np.rint(text_vectors(batch.column("text").to_pylist()) * _UNIT).astype(np.int64)
            lang = np.array(batch.column("lang").to_pylist(), dtype=object).astype(str)
            names = np.unique(lang)
            return {"lang": names.tolist(), "total": [vectors[lang == n].sum(0) for n in names]}

        return run

    sums = map_texts(docs.where("lang is not null"), "lang string, total array<long>", make, "lang")
    sums = sums.select("lang", F.posexplode("total").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v")).selectExpr("lang", "v.value as v").orderBy("lang").collect()
    total = np.array([r.v for r in rows], np.float64).reshape(len(rows), SIZE)
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return [r.lang for r in rows], total / np.where(length > 0, length, 1)


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs(doc_id, text)``.

    The score is the cosine moved to 0..1. A text that is NULL or has no letters is ``und`` with score 0, as
    is every text when there are no prototypes. Ties go to the first language in order.
    """
    shared = prototypes.mean(0) if len(languages) > 1 else np.zeros(SIZE)
    own = prototypes - shared
    own = (own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def make():
        def run(batch):
            vectors = text_vectors(batch.column("text").to_pylist())
            empty = ~vectors.any(1)
            if not languages:
                return {"doc_id": batch.column("doc_id"), "lang_pred": [UNKNOWN] * len(empty), "score": np.zeros(len(empty))}
            vectors = vectors - shared.astype(np.float32)
            cosine = vectors @ own.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            best = cosine.argmax(1)
            score = np.clip((1 + cosine.max(1).astype(np.float64)) / 2, 0, 1)
            names = [UNKNOWN if e else languages[b] for e, b in zip(empty, best)]
            return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": np.where(empty, 0.0, score)}

        return run

    return map_texts(docs, "doc_id long, lang_pred string, score double", make)


def held_out() -> F.Column:
    """A fifth of all documents, by a checksum of their id, that prototypes are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def foreign_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` of the rows of ``docs(doc_id, text, lang)`` whose text is in none of their languages.

    These are texts without letters, and texts of ``LEAST_LENGTH`` or more that are no nearer to any language than
    chance brings unrelated vectors. Shorter texts, and those that only repeat a word or shout, stay out of it. Languages
    are learned from the rows that name theirs and are not held out; with none to learn from, only texts without
    letters are foreign.
    """
    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    silent = docs.where(~has_letters).select("doc_id")
    languages, prototypes = learn_prototypes(docs.where(~held_out()))
    if not languages:
        return silent
    scored = identify(docs.where(has_letters & (F.length("text") >= LEAST_LENGTH)), languages, prototypes)
    return silent.unionByName(scored.where(F.col("score") < (1 + CHANCE) / 2).select("doc_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each of ``documents``, learned from those that are not held out."""
    docs = scan_raw(spark, folder, "documents")
    found = identify(docs, *learn_prototypes(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
