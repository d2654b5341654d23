"""Removal of long word spans that an earlier document already has, over a compacted De Bruijn graph.

A run of ``span`` words is an edge of the graph: it leads from its first ``span - 1`` words to its last. A
text is a walk along such edges. Its walk is cut into paths where the anchor changes, the anchor being the
least hash among the shorter runs inside an edge. Equal edges have equal anchors, so an anchor with only one
path does not branch: all its edges go together, and the path's first document is that of each edge. Only
where several paths share an anchor are the edges themselves written and joined, once for each different
path, however many documents walk it. The results name places in the paths, which lead back to the words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.llm.batches import map_texts
from stagemart.llm.hot_keys import join_facts
from stagemart.llm.saved import drop_saved, saved
from stagemart.llm.words import Words, mix, split_words, windows
from stagemart.sources.store import shared_work_dir
from stagemart.sources.tables import scan_raw

SPAN = 50
_PATH_EDGES = 256  # longer paths, as in a text that repeats one word, are cut
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` words, the least hash among its runs of half that length."""
    least = windows(hashes, span // 2)
    width, reach = span - span // 2 + 1, 1
    while reach < width:  # minimum over twice the width, then over the rest
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


@dataclass
class Paths:
    """The paths of one text: ``starts`` holds the first edge of each, and the number of edges at the end."""

    row: int
    edges: np.ndarray
    starts: np.ndarray
    names: np.ndarray  # equal for equal paths
    anchors: np.ndarray


def text_paths(words: Words, span: int, wanted: np.ndarray | None = None) -> Iterator[Paths]:
    """The paths of every text, or of those ``wanted`` marks, that has ``span`` words or more."""
    hashes = words.hashes()
    for row, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
        if b - a < span or (wanted is not None and not wanted[row]):
            continue
        edges, anchors = windows(hashes[a:b], span), _anchors(hashes[a:b], span)
        at = np.arange(len(edges))
        first = np.maximum.accumulate(np.where(np.r_[True, anchors[1:] != anchors[:-1]], at, 0))
        place = (at - first) % _PATH_EDGES
        starts = np.flatnonzero(place == 0)
        names = np.add.reduceat(mix(edges + place.astype(np.uint64) * _STEP), starts)
        yield Paths(row, edges.view(np.int64), np.r_[starts, len(edges)], names.view(np.int64), anchors[starts].view(np.int64))


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _walked_paths(docs: DataFrame, span: int) -> DataFrame:
    """``path, anchor, doc_id, row_key``, once for each row and path."""

    def make():
        def run(batch):
            names, anchors, rows = [], [], []
            for found in text_paths(split_words(batch.column("text")), span):
                name, one = np.unique(found.names, return_index=True)
                names.append(name)
                anchors.append(found.anchors[one])
                rows.append(np.full(len(name), found.row))
            rows = pa.array(_joined(rows))
            return {"path": _joined(names), "anchor": _joined(anchors), "doc_id": batch.column("doc_id").take(rows), "row_key": batch.column("row_key").take(rows)}

        return run

    return map_texts(docs.where("doc_id is not null"), "path long, anchor long, doc_id long, row_key long", make, "row_key")


def _edges_of(docs: DataFrame, wanted: DataFrame, span: int) -> DataFrame:
    """``edge, path, place, doc_id`` for the edges of the ``paths`` that ``wanted(row_key, paths)`` names."""

    def make():
        def run(batch):
            wanted, edges, paths, places, rows = batch.column("paths"), [], [], [], []
            for found in text_paths(split_words(batch.column("text")), span):
                names, one = np.unique(found.names, return_index=True)
                for i in one[np.isin(names, wanted[found.row].values.to_numpy())].tolist():
                    part = found.edges[found.starts[i] : found.starts[i + 1]]
                    edges.append(part)
                    paths.append(np.full(len(part), found.names[i]))
                    places.append(np.arange(len(part)))
                    rows.append(np.full(len(part), found.row))
            at = pa.array(_joined(rows))
            return {"edge": _joined(edges), "path": _joined(paths), "place": _joined(places).astype(np.int32), "doc_id": batch.column("doc_id").take(at)}

        return run

    return map_texts(docs.join(wanted, "row_key"), "edge long, path long, place int, doc_id long", make, "paths")


def _kept_words(docs: DataFrame, span: int) -> DataFrame:
    """What is left of each text without the ``repeats(path, first, last)`` of its row."""

    def make():
        def run(batch):
            words, repeats = split_words(batch.column("text")), batch.column("repeats")
            found = {p.row: p for p in text_paths(words, span, repeats.is_valid().to_numpy(False))}
            out = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
            for row, (a, b) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist())):
                change = np.zeros(b - a + 1, np.int64)
                if row in found:
                    paths, gone = found[row], repeats[row].values
                    path, first, last = (gone.field(i).to_numpy() for i in range(3))
                    order = np.argsort(path, kind="stable")
                    low, high = (np.searchsorted(path[order], paths.names, side) for side in ("left", "right"))
                    n = high - low
                    at = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
                    start, end = np.repeat(paths.starts[:-1], n), np.repeat(paths.starts[1:], n)
                    np.add.at(change, start + first[at], 1)
                    np.add.at(change, np.minimum(start + last[at], end - 1) + span, -1)
                kept = np.cumsum(change[:-1]) == 0
                text = words.joined(a + np.flatnonzero(kept))
                out["n_words"].append(b - a)
                out["n_removed"].append(int((~kept).sum()))
                out["kept_sha256"].append(hashlib.sha256(text).hexdigest())
                out["kept_text"].append(text.decode())
            return {"doc_id": batch.column("doc_id"), **out}

        return run

    return map_texts(docs, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string", make, "repeats")


def remove_repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row of ``docs(doc_id, text)``.

    A word goes if a run of ``span`` words around it also stands in a document with a smaller ``doc_id``;
    runs are judged on the given texts. The words kept are joined by one space. A NULL text has no words. A
    NULL ``doc_id`` neither removes words elsewhere nor loses any. Repeated rows get the same result.
    """
    shared_work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))

    walked = saved(_walked_paths(docs, span))
    anchors = walked.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), (F.min("path") < F.max("path")).alias("branches"), F.count("*").alias("n")
    )
    anchors = saved(anchors.where("low < high").select("anchor", "branches", "n"))
    shared = saved(join_facts(walked, anchors, "anchor").select("path", "branches", "doc_id", "row_key"))
    drop_saved(walked, anchors)

    paths = saved(
        shared.groupBy("path").agg(
            F.min(F.struct("doc_id", "row_key")).alias("source"), F.max("doc_id").alias("high"), F.first("branches").alias("branches"), F.count("*").alias("n")
        )
    )
    branching = paths.where("branches").groupBy("source.row_key").agg(F.collect_list("path").alias("paths"))
    edges = saved(_edges_of(docs, branching, span))
    sources = saved(edges.groupBy("edge").agg(F.min("doc_id").alias("source"), F.count("*").alias("n")))
    # Neighbouring edges of a path with the same first document are one repeat.
    repeats = join_facts(edges, sources, "edge").groupBy("path", "source").agg(F.array_sort(F.collect_set("place")).alias("places"))
    starts = F.expr("filter(places, (p, i) -> i = 0 or places[i - 1] < p - 1)")
    ends = F.expr("filter(places, (p, i) -> i = size(places) - 1 or places[i + 1] > p + 1)")
    repeats = repeats.select("path", F.explode(F.arrays_zip(starts.alias("first"), ends.alias("last"))).alias("r"), "source")
    repeats = repeats.groupBy("path").agg(F.collect_list(F.struct("source", "r.first", "r.last")).alias("repeats"))
    whole = F.array(F.struct(F.col("source.doc_id").alias("source"), F.lit(0).alias("first"), F.lit(_PATH_EDGES).alias("last")))
    repeats = paths.where("branches").select("path", "high", "n").join(repeats, "path").unionByName(
        paths.where("not branches").select("path", "high", "n", whole.alias("repeats"))
    )
    repeats = saved(repeats.where("exists(repeats, r -> r.source < high)").drop("high"))
    drop_saved(paths, edges, sources)

    gone = join_facts(shared, repeats, "path").select("row_key", "path", "doc_id", F.explode("repeats").alias("r")).where("r.source < doc_id")
    gone = saved(gone.groupBy("row_key").agg(F.collect_set(F.struct("path", "r.first", "r.last")).alias("repeats")))
    drop_saved(shared, repeats)
    return _kept_words(docs.join(gone, "row_key", "left"), span)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of ``documents`` without spans of 50 words that earlier documents have."""
    return remove_repeated_spans(scan_raw(spark, folder, "documents")).drop("kept_text")
