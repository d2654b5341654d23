"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a 63-bit key: a hash of the text, then a hash of the id, so equal texts stand
together. Exact byte counts below candidate keys are taken over all partitions and the candidates refined
until every boundary between shards is close enough; then each document's shard follows from its key,
and the documents move there in one exchange.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.sources.store import shared_work_dir
from stagemart.sources.tables import scan_raw

SHARDS = 16
TOLERANCE = 0.002
_KEY_BITS = 63
_STEP_BITS = 9
_PART_BYTES = 4 << 20


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which new shards begin, from ``keyed(key, size)``.

    Every round splits the key range around each open boundary in 512 and counts the bytes of each part, so
    the driver sees at most 512 sums for each boundary. A boundary is done within ``tolerance`` of a shard's
    size, or when a single key is left.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    goals = [total * i / shards for i in range(1, shards)]
    done: dict[int, int] = {}
    open_ = {i: (0, 0) for i in range(shards - 1)}  # boundary -> start of its range, bytes below it
    bits = _KEY_BITS
    while open_:
        step = max(bits - _STEP_BITS, 0)
        prefixes = sorted({start >> bits for start, _ in open_.values()})
        part = F.shiftright("key", step)
        counted = keyed.where(F.shiftright("key", bits).isin(prefixes)) if bits < _KEY_BITS else keyed
        sums = {r.part: r.size for r in counted.groupBy(part.alias("part")).agg(F.sum("size").alias("size")).collect()}
        left = {}
        for i, (start, below) in open_.items():
            first = start >> step
            sizes = np.array([sums.get(first + k, 0) for k in range(1 << (bits - step))], dtype=object)
            edges = below + np.r_[0, np.cumsum(sizes)]
            near = int(np.argmin(np.abs(edges - goals[i])))
            if step == 0 or abs(edges[near] - goals[i]) <= tolerance * total / shards:
                done[i] = (first + near) << step
            else:
                inside = max(int(np.searchsorted(edges.astype(float), goals[i], "right")) - 1, 0)
                left[i] = ((first + inside) << step, int(edges[inside]))
        open_, bits = left, step
    return [done[i] for i in range(shards - 1)]


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs(doc_id, text, ...)`` with ``size``, ``shard`` and ``slot``, each row moved to its place in its shard.

    Shards have near-equal sums of ``size`` (UTF-8 bytes plus 1; a NULL text counts 1). Equal texts share a
    shard unless a boundary must cut through them to stay within ``tolerance``. Slots count from 0 in each
    shard without gaps. Repeated rows each get a slot. All columns are kept; those named like the new ones are
    replaced. The documents are exchanged once, by shard and range of slots.
    """
    shared_work_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text) + F.lit(1).cast("long")
    key = F.shiftleft(F.xxhash64(text).bitwiseAND(0x7FFFFFFF), 32).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(0xFFFFFFFF))
    keyed = docs.select(size.alias("size"), key.alias("key")).checkpoint()
    splitters = find_splitters(keyed, shards, tolerance)
    # Slots: documents fall evenly into parts of a shard, and each part starts where those before it end.
    parts = (keyed.agg(F.sum("size")).first()[0] or 0) // shards // _PART_BYTES + 1
    shard = sum(((F.col("key") >= s).cast("int") for s in splitters), F.lit(0))
    place = {"shard": shard, "part": F.pmod(F.xxhash64("key"), F.lit(parts))}
    sizes = keyed.withColumns(place).groupBy("shard", "part").count()
    starts = sizes.selectExpr("shard", "part", "sum(count) over (partition by shard order by part) - count as start")
    names = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    moved = docs.select(F.struct(*names).alias("row"), key.alias("key")).withColumns(place).repartition("shard", "part")
    numbered = moved.selectExpr("*", "row_number() over (partition by shard, part order by key) - 1 as nth")
    placed = numbered.join(starts, ["shard", "part"]).select("row.*", "shard", (F.col("start") + F.col("nth")).alias("slot"))
    return placed.select(*names, size.alias("size"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shard_by_bytes`` as Parquet with one folder for each shard, rows in order of their slots."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` in 16 shards of near-equal bytes, with a checksum of each text as it arrived."""
    found = shard_by_bytes(scan_raw(spark, folder, "documents"))
    return found.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
