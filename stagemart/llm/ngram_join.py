"""Documents whose sets of word n-grams overlap by a given Jaccard similarity, joined over prefix trees.

Sets are kept in one global order, rare n-grams last. Two similar sets must share one of their last few
n-grams, so those are the join keys. Documents with equal sets are one class and are joined once. A key's
classes are first compared with one of them, which connects large groups of near copies with few pairs;
after that, only classes that are not yet connected are compared. A comparison walks one set through the
tree of the others: sets that begin alike share the overlap counted so far, and a branch ends as soon as
the n-grams left cannot reach the overlap needed. Keys with many classes still apart are compared block by
block, so that no list of their pairs is ever written.

Before any walk, pairs are tested by parity: a bit for each hash bucket says whether a set has an odd number of
n-grams there. Two sets differ in at least as many n-grams as bits, so pairs with too many unequal bits can't be
similar. Whole sets are only sent for the pairs that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagemart.llm.batches import map_texts
from stagemart.llm.components import connected_components
from stagemart.llm.saved import drop_saved, saved
from stagemart.llm.words import mix, split_words, windows
from stagemart.sources.tables import scan_raw

WORDS = 5
PERCENT = 80
CROWD = 4096  # pairs of a key that are listed one by one; keys with more are compared in blocks
_ORDER_BITS = 20  # the order of n-grams rests on a table of 2**20 counts
_BLOCK_SHINGLES = 1 << 20
_PARITY_WORDS = 32  # 64-bit words of a set's parity bits
_COARSE_WORDS = 2  # and of the folded ones that are compared first
_COMPARED = 1 << 20  # pairs whose parity bits are compared at once


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text; a text of fewer words is one n-gram."""
    words = split_words(texts)
    hashes = words.hashes(lower=True)
    grams = windows(hashes, size)
    out = []
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a : b - size + 1]))
        elif b > a:
            out.append(mix(windows(hashes[a:b], b - a) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def _class_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    return np.array([int(mix(s).sum(dtype=np.uint64)) ^ len(s) for s in sets], np.uint64).view(np.int64)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _ORDER_BITS)).astype(np.int64)


def _common_first(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return shingles[np.lexsort((shingles, -counts[_bucket(shingles)]))]


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bits for each set: whether the number of its n-grams in a hash bucket is odd."""
    bits = 64 * _PARITY_WORDS
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    place = (np.concatenate([np.zeros(0, np.uint64), *sets]) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(row * bits + place, minlength=len(sets) * bits).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64).reshape(len(sets), _PARITY_WORDS)


def _order_table(docs: DataFrame, size: int) -> np.ndarray:
    """Roughly how common n-grams are, by hash bucket. Any table gives right results; a good one, few pairs."""

    def make():
        def run(batch):
            sets = shingle_sets(batch.column("text"), size)
            bucket, count = np.unique(_bucket(np.concatenate(sets)), return_counts=True)
            return {"bucket": bucket[count > 1], "count": count[count > 1].astype(np.int64)}

        return run

    rows = map_texts(docs, "bucket long, count long", make).groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(1 << _ORDER_BITS, np.int64)
    table[rows.column("bucket").to_numpy()] = rows.column("count").to_numpy()
    return table


def _overlaps(left: list[np.ndarray], right: list[np.ndarray], same_left: np.ndarray, percent: int) -> np.ndarray:
    """Whether each pair of ordered sets is similar; pairs with the same left set stand together."""
    out = np.zeros(len(left), bool)
    starts = np.flatnonzero(np.r_[True, ~same_left[1:]]) if len(left) else []
    for a, b in zip(starts, [*starts[1:], len(left)]):
        query = np.sort(left[a])
        path, shared = np.zeros(0, np.uint64), np.zeros(1, np.int64)
        for i in sorted(range(a, b), key=lambda i: right[i][:4].tolist()):
            one = right[i]
            needed = -(-percent * (len(query) + len(one)) // (100 + percent))
            n = min(len(path), len(one))
            differ = np.flatnonzero(path[:n] != one[:n])
            depth = int(differ[0]) if len(differ) else n
            path, shared = path[:depth], shared[: depth + 1]
            while len(path) < len(one) and shared[-1] + len(one) - len(path) >= needed:
                step = one[len(path) : len(path) + 256]
                at = np.minimum(np.searchsorted(query, step), len(query) - 1)
                path = np.r_[path, step]
                shared = np.r_[shared, shared[-1] + np.cumsum(query[at] == step)]
            out[i] = len(path) == len(one) and shared[-1] >= needed
    return out


def _lists(column: pa.Array) -> list[np.ndarray]:
    values = column.flatten().to_numpy().view(np.uint64)
    sizes = np.r_[0, np.cumsum(column.value_lengths().to_numpy())]
    return [values[i:j] for i, j in zip(sizes[:-1], sizes[1:])]


def _alike(queries: np.ndarray, others: np.ndarray, query_sizes: np.ndarray, other_sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that sizes and parity bits leave open; ``other_sizes`` ascend."""
    fold = lambda bits: np.bitwise_xor.reduce(bits.reshape(len(bits), -1, _COARSE_WORDS), 1)
    coarse_queries, coarse_others = fold(queries), fold(others)
    low = np.searchsorted(100 * other_sizes, percent * query_sizes)
    high = np.searchsorted(percent * other_sizes, 100 * query_sizes, "right")
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    step = max(1, _COMPARED // max(1, len(others)))
    for first in range(0, len(queries), step):
        part = slice(first, first + step)
        a, b = low[part].min(), high[part].max()
        # Of sizes m and n, similar sets differ in at most (m + n) * (100 - percent) / (100 + percent) n-grams.
        most = (query_sizes[part, None] + other_sizes[None, a:b]) * (100 - percent) // (100 + percent)
        unequal = sum(np.bitwise_count(coarse_queries[part, None, i] ^ coarse_others[None, a:b, i]).astype(np.int32) for i in range(_COARSE_WORDS))
        q, o = np.nonzero(unequal <= most)
        most, q, o = most[q, o], q + first, o + a
        for some in range(0, len(q), _COMPARED // _PARITY_WORDS):
            x, y = q[some : some + _COMPARED // _PARITY_WORDS], o[some : some + _COMPARED // _PARITY_WORDS]
            keep = np.bitwise_count(queries[x] ^ others[y]).sum(1, dtype=np.int64) <= most[some : some + len(x)]
            found.append((x[keep], y[keep]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def link_blocks(sets: list[np.ndarray], asks: np.ndarray, component: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the sets that ``asks`` marks and the others, enough to connect all components that similar pairs connect.

    Sets run from rare n-grams to common ones. A pair is not compared once its components are connected.
    """
    sizes = np.array([len(s) for s in sets])
    bits = parities(sets)
    component = np.unique(component, return_inverse=True)[1]
    queries, others = np.flatnonzero(asks), np.flatnonzero(~asks)
    queries, others = queries[np.argsort(sizes[queries], kind="stable")], others[np.argsort(sizes[others], kind="stable")]
    a, b = _alike(bits[queries], bits[others], sizes[queries], sizes[others], percent)
    links = []
    cuts = np.searchsorted(a, np.arange(len(queries) + 1))
    for i in np.unique(a):
        query, left = queries[i], others[b[cuts[i] : cuts[i + 1]]]
        while True:
            left = left[component[left] != component[query]]
            if not len(left):
                break
            one = np.unique(component[left], return_index=True)[1]  # one set of each component
            tested = left[one]
            similar = _overlaps([sets[query]] * len(tested), [sets[t] for t in tested], np.arange(len(tested)) > 0, percent)
            for other in tested[similar]:
                links.append((query, other))
                component[component == component[other]] = component[query]
            left = np.delete(left, one)
    links = np.array(links, np.int64).reshape(-1, 2)
    return links[:, 0], links[:, 1]


def _similar_in_blocks(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect the components of ``crowded(key, class, n, component, main)``, key by key.

    Classes outside a key's main component are the queries. Queries and classes are dealt into blocks of
    bounded size, and each block of queries meets each block of classes in a task of its own.
    """
    outside = F.col("component") != F.col("main")
    blocks = lambda n: F.ceil(F.sum(n) / _BLOCK_SHINGLES).cast("int")
    counts = crowded.groupBy("key").agg(blocks(F.when(outside, F.col("n")).otherwise(0)).alias("rows"), blocks(F.col("n")).alias("columns"))
    dealt = crowded.join(counts, "key")
    own = lambda n: F.pmod(F.xxhash64("class"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = dealt.where(outside).select("key", "class", "component", F.lit(True).alias("asks"), own("rows").alias("row"), every("columns").alias("column"))
    held = dealt.select("key", "class", "component", F.lit(False).alias("asks"), every("rows").alias("row"), own("columns").alias("column"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        names = table.column("class").to_numpy()
        sets_ = [s[::-1] for s in _lists(table.column("shingles").combine_chunks())]
        a, b = link_blocks(sets_, table.column("asks").to_numpy(), table.column("component").to_numpy(), percent)
        return pa.table({"a": names[a], "b": names[b]})

    return asked.unionByName(held).join(sets, "class").groupBy("key", "row", "column").applyInArrow(compare, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose sets are similar enough."""

    def check(batches):
        for batch in batches:
            if len(batch):
                b = batch.column("b").to_numpy()
                keep = _overlaps(_lists(batch.column("b_set")), _lists(batch.column("a_set")), np.r_[False, b[1:] == b[:-1]], percent)
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return (
        pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("a_set")), "a")
        .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("b_set")), "b")
        .select("a", "b", "a_set", "b_set")
        .mapInArrow(check, "a long, b long")
    )


def similar_groups(docs: DataFrame, size: int = WORDS, percent: int = PERCENT, crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text)``.

    Two documents link when their sets of ``size``-word shingles (A-Z folded to lower case) have a Jaccard
    similarity of ``percent`` or more; the component is the smallest ``doc_id`` reachable over links. A
    NULL text or one without words has an empty set and links with nothing. Rows may repeat; a NULL
    ``doc_id`` stays NULL and never names a component unless no other is there. ``crowd`` sets how the work
    is laid out, never its result.
    """
    order = docs.sparkSession.sparkContext.broadcast(_order_table(docs, size))

    def summaries():
        def run(batch):
            sets = shingle_sets(batch.column("text"), size)
            return {
                "doc_id": batch.column("doc_id"),
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "class": _class_ids(sets),
                "parity": pa.array(list(parities(sets).view(np.int64)), pa.list_(pa.int64())),
            }

        return run

    def last_shingles():
        done = set()  # a class sends its keys once for each task, however many copies the task holds

        def run(batch):
            sets = [s for s in shingle_sets(batch.column("text"), size) if len(s)]
            new = []
            for s, name in zip(sets, _class_ids(sets).tolist()):
                if name not in done:
                    done.add(name)
                    new.append(s)
            sets = new
            keys, lengths = [], [len(s) for s in sets]
            for s in sets:
                ordered = _common_first(s, order.value)[::-1]
                keys.append(ordered[: len(s) - -(-percent * len(s) // 100) + 1])
            counts = [len(k) for k in keys]
            return {
                "key": np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64),
                "class": np.repeat(_class_ids(sets), counts),
                "n": np.repeat(np.array(lengths, np.int32), counts),
                "place": np.concatenate([np.zeros(0, np.int32), *[np.arange(1, c + 1, dtype=np.int32) for c in counts]]),
            }

        return run

    def full_sets():
        def run(batch):
            sets = shingle_sets(batch.column("text"), size)
            return {"class": _class_ids(sets), "shingles": pa.array([_common_first(s, order.value).view(np.int64) for s in sets], pa.list_(pa.int64()))}

        return run

    members = saved(map_texts(docs, "doc_id long, n_shingles long, class long, parity array<long>", summaries))
    classes = members.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    bits = members.where("n_shingles > 0").select("class", "n_shingles", "parity").dropDuplicates(["class"])
    # Keys are exchanged once. Next to each other, those of a single class are seen and dropped.
    of_key = Window.partitionBy("key")
    keys = map_texts(docs, "key long, class long, n int, place int", last_shingles).repartition("key")
    keys = keys.withColumns({"other": F.max("class").over(of_key), "head": F.min(F.struct("n", "class", "place")).over(of_key)})
    keys = keys.withColumn("low", F.min("class").over(of_key)).where("low <> other").drop("low", "other")
    keys = saved(keys.dropDuplicates(["key", "class"]))

    def possible(a_n: str, a_place: str, b_n: str, b_place: str) -> str:
        # A shared key splits both sets in two, and each half shares at most its shorter side.
        most = f"least({a_place}, {b_place}) + least({a_n} - {a_place}, {b_n} - {b_place})"
        return f"{100 + percent} * ({most}) >= {percent} * ({a_n} + {b_n})"

    def alike(pairs: DataFrame) -> DataFrame:
        # The pairs (a, b) that may be similar by their parity bits.
        for side in ("a", "b"):
            pairs = pairs.join(bits.select(F.col("class").alias(side), F.col("n_shingles").alias(f"{side}_n"), F.col("parity").alias(f"{side}_bits")), side)
        unequal = "aggregate(zip_with(a_bits, b_bits, (x, y) -> bit_count(x ^ y)), 0, (sum, n) -> sum + n)"
        return pairs.where(f"{100 + percent} * {unequal} <= {100 - percent} * (a_n + b_n)").select("a", "b")

    def sets_of(wanted: DataFrame) -> DataFrame:
        wanted = saved(wanted.distinct().join(classes, "class").select("doc_id").distinct())
        chosen = docs.select("doc_id", "text").join(wanted, docs.doc_id.eqNullSafe(wanted.doc_id), "left_semi")
        sets = saved(map_texts(chosen, "class long, shingles array<long>", full_sets).dropDuplicates(["class"]))
        drop_saved(wanted)
        return sets

    both = F.explode(F.array("a", "b")).alias("class")
    stars = keys.where("class <> head.class").where(possible("n", "place", "head.n", "head.place"))
    stars = saved(alike(stars.select(F.col("class").alias("a"), F.col("head.class").alias("b")).distinct()))
    sets = sets_of(stars.select(both))
    links = saved(_similar(stars, sets, percent))
    drop_saved(sets)
    found = connected_components(links)

    # Classes of one key that are still apart: each outside the key's largest component against all others.
    labelled = keys.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    largest = labelled.groupBy("key", "component").count().groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.max("count").alias("joined"), F.sum("count").alias("members")
    )
    largest = largest.where("joined < members").selectExpr("key", "main", f"(members - joined) * members > {crowd} as crowded")
    labelled = saved(labelled.join(largest, "key").select("key", "class", "n", "place", "component", "main", "crowded"))
    drop_saved(keys)
    crowded, apart = labelled.where("crowded"), labelled.where("not crowded")
    outside = apart.where("component <> main").select("key", *[F.col(c).alias(f"a_{c}") for c in ("class", "n", "place", "component")])
    rest = (
        outside.join(apart, "key")
        .where("a_component <> component and (component = main or a_class > class)")
        .where(possible("a_n", "a_place", "n", "place"))
        .select(F.greatest("a_class", "class").alias("a"), F.least("a_class", "class").alias("b"))
        .distinct()
    )
    tested = stars.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rest = saved(alike(rest.join(tested, ["a", "b"], "left_anti")))
    sets = sets_of(rest.select(both))
    more = saved(_similar(rest, sets, percent))
    drop_saved(stars, rest, sets)
    sets = sets_of(crowded.select("class"))
    most = saved(_similar_in_blocks(crowded, sets, percent))
    drop_saved(labelled, sets)
    links = links.unionByName(more).unionByName(most)

    found = connected_components(links).withColumnRenamed("node", "class")
    groups = classes.join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(names, "component").select("class", "component_id")
    return members.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among ``documents``: five-word shingles, similarity of 0.8 or more."""
    return similar_groups(scan_raw(spark, folder, "documents"))
