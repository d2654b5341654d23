"""Benchmark passages in documents, found by greedy string tiling.

Runs of a few words that a document shares with a test item are the seeds, found by their Karp-Rabin
hashes. Seeds in a row join to matches; the longest match that overlaps no earlier one is marked, again
and again. The share of the item's words that is marked shows a leak, in whatever order its parts stand.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stagemart.llm.batches import map_texts
from stagemart.llm.words import split_words, windows
from stagemart.sources.tables import scan_raw

SEED = 5
COVERAGE = 0.6
BLOCK_BYTES = 8 << 20


def tile(at: np.ndarray, item_at: np.ndarray, seed: int) -> int:
    """The number of item words that greedy tiling marks, from the places where seeds of both texts agree."""
    order = np.lexsort((at, at - item_at))
    at, item_at = at[order], item_at[order]
    breaks = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(item_at) != 1)])
    sizes = np.diff(np.r_[breaks, len(at)]) + seed - 1
    heap = [(-n, i, j) for n, i, j in zip(sizes.tolist(), at[breaks].tolist(), item_at[breaks].tolist())]
    heapq.heapify(heap)
    used, item_used = set(), set()
    while heap:
        n, i, j = heapq.heappop(heap)
        free = [i + k not in used and j + k not in item_used for k in range(-n)]
        if all(free):
            used.update(range(i, i - n))
            item_used.update(range(j, j - n))
            continue
        start = None
        for k, ok in enumerate([*free, False]):  # what is left of the match competes anew
            if ok and start is None:
                start = k
            elif not ok and start is not None:
                if k - start >= seed:
                    heapq.heappush(heap, (start - k, i + start, j + start))
                start = None
    return len(item_used)


def _blocks(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[int, str]]]:
    """All test items, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        block.append(tuple(row))
        size += len(row.text)
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaked_items(docs: DataFrame, benchmark: DataFrame, seed: int = SEED, coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, item_id, coverage`` of each test item that a document holds to a share of ``coverage`` or more.

    ``benchmark(item_id, text)`` goes to the tasks in blocks of ``block_bytes``, each against all documents.
    Case is ignored for A-Z. Items of fewer than ``seed`` words can't be told from chance and never match;
    NULL and empty texts hold nothing. Repeated documents give repeated rows.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, coverage double"

    def search(block):
        shared = spark.sparkContext.broadcast(block)

        def make():
            words = split_words(pa.array([t for _, t in shared.value], pa.string()))
            grams = windows(words.hashes(lower=True), seed)
            sizes = np.diff(words.rows)
            item = np.repeat(np.arange(len(sizes)), np.maximum(sizes - seed + 1, 0))
            place = np.concatenate([np.zeros(0, np.int64), *[np.arange(n - seed + 1) for n in sizes if n >= seed]]).astype(np.int64)
            grams = grams[words.rows[item] + place] if len(item) else np.zeros(0, np.uint64)
            order = np.argsort(grams, kind="stable")
            grams, item, place = grams[order], item[order], place[order]

            def run(batch):
                text = split_words(batch.column("text"))
                found = windows(text.hashes(lower=True), seed)
                low, high = np.searchsorted(grams, found), np.searchsorted(grams, found, "right")
                hit = np.flatnonzero(high > low)
                row = np.searchsorted(text.rows, hit, "right") - 1
                inside = hit + seed <= text.rows[row + 1]
                hit, row = hit[inside], row[inside]
                count = (high - low)[hit]
                seeds = np.repeat(low[hit] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum()) if len(hit) else hit
                at, row, which, item_at = np.repeat(hit, count), np.repeat(row, count), item[seeds], place[seeds]
                order = np.lexsort((which, row))
                at, row, which, item_at = at[order], row[order], which[order], item_at[order]
                starts = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(which) != 0)]) if len(row) else []
                out = []
                for a, b in zip(starts, [*starts[1:], len(row)]):
                    share = tile(at[a:b], item_at[a:b], seed) / int(sizes[which[a]])
                    if share >= coverage:
                        out.append((int(row[a]), shared.value[which[a]][0], share))
                return {
                    "doc_id": batch.column("doc_id").take(pa.array([o[0] for o in out], pa.int64())),
                    "item_id": pa.array([o[1] for o in out], pa.int64()),
                    "coverage": pa.array([o[2] for o in out], pa.float64()),
                }

            return run

        return map_texts(docs, schema, make)

    found = [search(block) for block in _blocks(benchmark, block_bytes)]
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which of ``documents`` hold which items of ``benchmark``."""
    return leaked_items(scan_raw(spark, folder, "documents"), scan_raw(spark, folder, "benchmark"))
