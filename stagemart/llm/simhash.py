"""Near copies by SimHash: fingerprints that differ in few bits, found through vantage-point trees.

Each distinct fingerprint is one point, however many documents share it. A tree cuts the points into shards
by their Hamming distance from vantage points. By the triangle inequality, two points within ``bits`` of each
other can lie on both sides of a cut only if both are near it, so a point also visits the shards beyond the cuts
that it is near to. Each shard then grows a tree of its own and compares the points that meet in a leaf.
A point has at most 2,080 neighbours within two bits, so links grow with the points and never with
the square of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stagemart.llm.batches import map_texts
from stagemart.llm.components import connected_components
from stagemart.llm.hot_keys import join_facts
from stagemart.llm.word_blocks import word_blocks
from stagemart.sources.store import shared_work_dir
from stagemart.sources.tables import scan_raw

WORDS = 3
BITS = 2
SEED = 42
LEAF = 256
SHARD_POINTS = 1 << 18  # most points that are at home in one shard
SAMPLE = 64  # points for each shard that the first tree is grown from
_CANDIDATES = 4
_CELLS = 1 << 22


def fingerprint(text: str | None, size: int = WORDS) -> int:
    """The SimHash of all runs of ``size`` words, A-Z folded to lower case: a bit is set if most of their hashes set it.

    A text of fewer words is one run; without words the fingerprint is zero.
    """
    folded = (text or "").encode().lower()
    counts, n = np.zeros(64, np.int64), 0
    for words in word_blocks(folded, size - 1):
        joined, ends, end = b" ".join(words), [], -1
        for word in words:
            end += len(word) + 1
            ends.append(end)
        starts = [0, *[e + 1 for e in ends]]
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(hashes)
    if n == 0:
        words = folded.split()
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


@dataclass
class Cut:
    """A node of a vantage-point tree: points within ``radius`` of ``vantage`` are near, the others far."""

    vantage: np.uint64
    radius: int
    near: Cut | int
    far: Cut | int


def grow(points: np.ndarray, leaf: int) -> Cut | int:
    """A tree over distinct points whose leaves are numbered from 0 and hold about ``leaf`` points.

    Of a few possible vantage points, the one that cuts most evenly is taken. Points that no cut parts
    well stay together.
    """
    rng, leaves = np.random.default_rng(len(points)), iter(range(len(points) + 1))

    def node(points: np.ndarray) -> Cut | int:
        if len(points) > leaf:
            best = (0, np.uint64(0), 0)
            for vantage in rng.choice(points, _CANDIDATES):
                within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
                least = np.minimum(within, len(points) - within)
                radius = int(np.argmax(least))
                best = max(best, (int(least[radius]), vantage, radius))
            smaller, vantage, radius = best
            if smaller * 16 >= len(points):
                near = np.bitwise_count(points ^ vantage) <= radius
                return Cut(vantage, radius, node(points[near]), node(points[~near]))
        return next(leaves)

    return node(points)


def meetings(tree: Cut | int, points: np.ndarray, home: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf: its number, the places of the points that come there, and which of them are at home.

    Any two points within ``bits`` of each other, of which at least one is at home in the tree, meet in a leaf
    where one is at home.
    """

    def walk(node: Cut | int, rows: np.ndarray, home: np.ndarray):
        if not len(rows):
            return
        if not isinstance(node, Cut):
            yield node, rows, home
            return
        distance = np.bitwise_count(points[rows] ^ node.vantage).astype(np.int64)
        near = distance <= node.radius
        inward = np.where(home, near, distance <= node.radius + bits)
        outward = distance + bits > node.radius
        yield from walk(node.near, rows[inward], home[inward])
        yield from walk(node.far, rows[outward], (home & ~near)[outward])

    yield from walk(tree, np.arange(len(points)), home)


def _join(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the least member of each point's group, after linking ``a`` with ``b``."""
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def linked_groups(points: np.ndarray, home: np.ndarray, bits: int, leaf: int = LEAF) -> np.ndarray:
    """For each of ``points`` the place of one point of its group; links need one end at home."""
    group = np.arange(len(points))
    for _, rows, at_home in meetings(grow(points[home], leaf), points, home, bits):
        hosts = rows[at_home]
        step = max(1, _CELLS // max(1, len(hosts)))
        for first in range(0, len(rows), step):
            guests = rows[first : first + step]
            a, b = np.nonzero(np.bitwise_count(points[guests][:, None] ^ points[hosts][None, :]) <= bits)
            group = _join(group, guests[a], hosts[b])
    return group


def _links(points: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``points(fingerprint)`` within ``bits`` of each other."""
    spark = points.sparkSession
    total = points.count()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = max(LEAF, min(-(-total // tasks), SHARD_POINTS))
    wanted = SAMPLE * -(-total // size)
    sample = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(total, 1))) < wanted).toArrow()
    tree = spark.sparkContext.broadcast(grow(np.sort(sample.column("fingerprint").to_numpy()).view(np.uint64), SAMPLE))

    def deal(batches):
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            for shard, rows, home in meetings(tree.value, values.view(np.uint64), np.ones(len(values), bool), bits):
                yield pa.RecordBatch.from_pydict({"shard": np.full(len(rows), shard, np.int32), "fingerprint": values[rows], "home": home})

    def link(table: pa.Table) -> pa.Table:
        values, home = table.column("fingerprint").to_numpy(), table.column("home").to_numpy()
        group = linked_groups(values.view(np.uint64), home, bits)
        joined = group != np.arange(len(group))
        return pa.table({"a": values[joined], "b": values[group[joined]]})

    return points.mapInArrow(deal, "shard int, fingerprint long, home boolean").groupBy("shard").applyInArrow(link, "a long, b long")


def near_copies(docs: DataFrame, size: int = WORDS, bits: int = BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``; other columns are ignored.

    Documents link when their fingerprints differ in at most ``bits`` bits; the component is the smallest
    ``doc_id`` reachable over links. Texts that are NULL, empty or without words have fingerprint zero and link
    like any other. Repeated rows stay repeated. A NULL ``doc_id`` stays NULL and names a component only if no
    other is there. An empty table gives an empty result.
    """
    shared_work_dir(docs.sparkSession)

    def fingerprints():
        def run(batch):
            found = np.array([fingerprint(t, size) for t in batch.column("text").to_pylist()], np.uint64)
            return {"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)}

        return run

    members = map_texts(docs, "doc_id long, fingerprint long", fingerprints).checkpoint()
    points = members.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).checkpoint()
    found = connected_components(_links(points.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    placed = points.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = placed.join(names, "component").select("fingerprint", "n", "component_id").checkpoint()
    return join_facts(members, named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copy_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among ``documents`` by SimHash, with fingerprints as 16 hex digits."""
    found = near_copies(scan_raw(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
