"""Drawing the documents that are most like a target collection, by importance weights.

Words and word runs fall into hashed buckets. A bucket weighs more the more frequent it is in the target than
in the documents, and a document's weight is the sum over its runs. Random noise with a Gumbel distribution, fixed by
``doc_id`` and seed, turns the highest scores into a draw without replacement in proportion to the weights.

The cutoff score is found without sorting all documents: each partition reports the median of its keys, the
median of these, weighted by size, cuts the keys, and the side without the cutoff goes. Each round drops a
guaranteed part of the keys. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.llm.batches import map_texts, slices
from stagemart.llm.word_blocks import word_blocks
from stagemart.sources.store import shared_work_dir
from stagemart.sources.tables import scan_raw

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
FEW = 4096  # keys left when the driver picks the cutoff itself
_LAST = np.iinfo(np.int64).max
# Letters, digits and all characters beyond ASCII make up words; A-Z is folded to lower case.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def run_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, list[np.ndarray]]:
    """The number of words of a text, and the buckets of all its runs of 1 to ``longest`` words, in parts."""
    folded, n, out = (text or "").encode().translate(_FOLD), 0, []
    for size in range(1, longest + 1):
        for words in word_blocks(folded, size - 1):
            n += len(words) if size == 1 else 0
            runs = words if size == 1 else [b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)]
            out.append(np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets)
    return n, out


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch) if len(batch) else ():
                for text in part.column("text"):
                    for found in run_buckets(text.as_py(), longest, buckets)[1]:
                        total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    up, down = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * up / ((s + 1.0) * down))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate, fixed by id and seed."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _median(high: np.ndarray, low: np.ndarray) -> tuple[int, int]:
    """The middle one of the keys ``(high, low)``, in linear time."""
    half = (len(high) - 1) // 2
    middle = np.partition(high, half)[half]
    ties = low[high == middle]
    at = half - int((high < middle).sum())
    return int(middle), int(np.partition(ties, at)[at])


def _up_to(high: int, low: int) -> Column:
    """Whether a row's key is at most ``(high, low)``."""
    return (F.col("high") < high) | ((F.col("high") == high) & (F.col("low") <= low))


def select_key(keys: DataFrame, nth: int, few: int = FEW) -> tuple[int, int]:
    """The ``nth`` smallest (from 1) of ``keys(high, low)``, compared by ``high`` and then by ``low``.

    Each round reads the keys left once. A partition returns three sizes and two medians; the driver sees no keys
    until at most ``few`` are left.
    """
    pivot, after, before = (_LAST, _LAST), None, None
    while True:
        left = keys
        if after is not None:
            left = left.where(~_up_to(*after))
        if before is not None:
            left = left.where(_up_to(before[0], before[1] - 1))

        def split(batches, pivot=pivot):
            parts = [(b.column("high").to_numpy(), b.column("low").to_numpy()) for b in batches]
            if sum(len(p[0]) for p in parts):
                high, low = (np.concatenate([p[i] for p in parts]) for i in range(2))
                less = (high < pivot[0]) | ((high == pivot[0]) & (low < pivot[1]))
                more = (high > pivot[0]) | ((high == pivot[0]) & (low > pivot[1]))
                for side, rows in ((-1, less), (0, ~less & ~more), (1, more)):
                    if rows.any():
                        middle = _median(high[rows], low[rows])
                        yield pa.RecordBatch.from_pydict({"side": [side], "n": [int(rows.sum())], "high": [middle[0]], "low": [middle[1]]})

        found = left.select("high", "low").mapInArrow(split, "side long, n long, high long, low long").collect()
        sizes = {side: sum(r.n for r in found if r.side == side) for side in (-1, 0, 1)}
        if nth <= sizes[-1]:
            side, before = -1, pivot
        elif nth <= sizes[-1] + sizes[0]:
            return pivot
        else:
            side, after, nth = 1, pivot, nth - sizes[-1] - sizes[0]
        if sizes[side] <= few:
            rest = left.where(_up_to(pivot[0], pivot[1] - 1) if side < 0 else ~_up_to(*pivot))
            return tuple(sorted(tuple(r) for r in rest.select("high", "low").collect())[nth - 1])
        seen, medians = 0, sorted((r.high, r.low, r.n) for r in found if r.side == side)
        for high, low, n in medians:
            seen += n
            if 2 * seen >= sizes[side]:
                pivot = (high, low)
                break


def _numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank`` (1, 2, 3...) in the given order: sorted over all partitions, each counted once."""
    ordered = rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).count().selectExpr("part", "sum(count) over (order by part) - count as start")
    numbered = ordered.withColumn("part", part).join(F.broadcast(sizes), "part")
    return numbered.withColumn("rank", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("part", "place", "start")


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST_RUN, buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS, seed: int = SEED, few: int = FEW,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs(doc_id, text)``.

    Of the rows with ``least_words`` words or more, ``percent`` in a hundred (rounded down) are drawn and ranked from
    the highest score on, ties by smaller ``doc_id``, NULL last; all others have a NULL rank. ``target(text)`` says
    what to look for. NULL and empty texts have no runs and weight 0. Of repeated rows, as many are drawn as there
    is room for. Empty tables are allowed on both sides, and other columns are ignored.
    """
    spark = docs.sparkSession
    shared_work_dir(spark)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def score():
        def run(batch):
            n_words, n_features, weight = [], [], []
            for text in batch.column("text"):
                n, found = run_buckets(text.as_py(), longest, buckets)
                n_words.append(n)
                n_features.append(sum(map(len, found)))
                weight.append(sum(int(gains.value[f].sum()) for f in found))
            chance = [noise(i, seed) for i in batch.column("doc_id").to_pylist()]
            scores = np.array(weight, np.int64) + np.array(chance, np.int64)
            return {"doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": n_features, "weight": weight, "score": scores}

        return run

    scored = map_texts(docs, "doc_id long, n_words long, n_features long, weight long, score long", score)
    scored = scored.withColumns({"high": -F.col("score"), "low": F.coalesce("doc_id", F.lit(int(_LAST)))}).checkpoint()
    able = scored.where(F.col("n_words") >= least_words)
    room = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if room == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    high, low = select_key(able, room, few)
    drawn = (F.col("n_words") >= least_words) & _up_to(high, low)
    winners = _numbered(scored.where(drawn), "high", "low").select(*columns, F.when(F.col("rank") <= room, F.col("rank")).alias("rank"))
    return winners.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of ``documents``, drawn for being like the texts of ``benchmark``; every document with its score."""
    return importance_ranks(scan_raw(spark, folder, "documents"), scan_raw(spark, folder, "benchmark"))
