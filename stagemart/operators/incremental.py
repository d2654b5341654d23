"""Watermark-based incremental loading: high watermark, delta filter, change detection and upsert.

An incremental run reads only raw rows stamped strictly after the greatest stamp already staged,
keeps the delta rows that are new or changed, and upserts them by key. The upsert rewrites the table
(Parquet has no MERGE), but the delta is written once, so Spark knows its size: it broadcasts a delta
below ``spark.sql.autoBroadcastJoinThreshold`` and streams the large staged table past it without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagemart.functions.measures import null_sentinel
from stagemart.sources.store import new_run_dir

# Watermark used when the staged table is empty.
EMPTY_WATERMARK = "1900-01-01 00:00:00"


def ntz_literal(value: str | datetime | None) -> Column:
    """A timestamp_ntz literal built from text, so the session time zone never shifts it."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def format_ntz(value: datetime | None) -> str | None:
    return None if value is None else value.isoformat(sep=" ")


def high_watermark(target: DataFrame | None, column: str) -> str:
    """Greatest ``column`` of the staged table, or 1900-01-01 00:00 if it is empty or absent.

    Returned as text (ISO format, microseconds kept) so it can be re-used as a timestamp_ntz literal.
    """
    if target is None:
        return EMPTY_WATERMARK
    row = target.agg(F.max(column).alias("w")).first()
    return format_ntz(row["w"]) if row and row["w"] is not None else EMPTY_WATERMARK


def incremental_filter(
    raw: DataFrame, column: str, watermark: str, partition_column: str | None = None
) -> DataFrame:
    """Rows stamped strictly after ``watermark``; a NULL stamp is never loaded.

    The predicate stays on the bare column so it reaches the Parquet scan. Parquet row groups are
    not skipped on timestamp_ntz statistics, so a raw log that is partitioned by load date should
    name that column in ``partition_column``: the extra ``>= date(watermark)`` prunes whole
    partitions and leaves the result unchanged.
    """
    out = raw.where(F.col(column) > ntz_literal(watermark))
    if partition_column is not None:
        out = out.where(F.col(partition_column) >= F.to_date(ntz_literal(watermark)))
    return out


def sentinel_key(df: DataFrame, columns: list[str], prefix: str = "") -> list[Column]:
    """The comparison values of ``columns``: each NULL replaced by its type's sentinel."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return [null_sentinel(F.col(c), types[c]).alias(prefix + c) for c in columns]


def changed_rows(delta: DataFrame, target: DataFrame | None, key: str, columns: list[str]) -> DataFrame:
    """Delta rows that are new or differ from the target in any of ``columns`` (NULL-sentinel rule).

    Only keys and a 64-bit hash of the compared values leave the target. The unchanged rows are found first and written, so
    that the delta is not exchanged where they are few, and once otherwise.
    """
    if target is None:
        return delta
    known = target.select(key, F.xxhash64(*sentinel_key(target, columns)).alias("_compared"))
    rows = delta.withColumn("_compared", F.xxhash64(*sentinel_key(delta, columns)))
    unchanged = materialise(shared_rows(known, rows, [key, "_compared"])[0])[0]
    return rows.join(unchanged, [key, "_compared"], "left_anti").select(*delta.columns)


def refuse_repeated_keys(delta: DataFrame, key: str) -> DataFrame:
    """``delta`` as it is; running it fails when a key other than NULL occurs twice.

    The keys are counted beside the rows, so the rows themselves are not exchanged.
    """
    counts = delta.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    error = F.raise_error(F.concat(F.lit(f"the delta holds this {key} twice: "), F.col(key).cast("string")))
    none = counts.where(F.when(F.col("_n") > 1, error.cast("bigint")).otherwise(F.col("_n")) == 0)
    return delta.unionByName(none.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in delta.schema.fields]))


def merge_upsert(target: DataFrame | None, delta: DataFrame, key: str, held: DataFrame | None = None) -> DataFrame:
    """Update matching keys and insert new ones; never delete.

    A key that occurs twice in the delta fails the merge. NULL keys match nothing, so such rows are inserted.
    Columns that only the delta has are appended to the target, whose other rows get NULL there. In columns that only the
    target has, matched rows keep their stored values. Column order follows the delta, then the target's own columns.
    With no target the delta is the whole table (a first run). ``held`` may name the delta's keys that the target has; as
    these are few, Spark can mostly broadcast them where it would have to exchange the target for the whole delta.
    """
    if target is None:
        return delta
    extra = [c for c in target.columns if c not in delta.columns]
    kept = target.join((delta if held is None else held).select(key), key, "left_anti")
    merged = refuse_repeated_keys(delta, key)
    if extra:
        stored = target.select(key, *extra).join(delta.select(key), key, "left_semi")
        merged = merged.join(stored, key, "left")
    return kept.unionByName(merged, allowMissingColumns=True).select(*delta.columns, *extra)


def shared_rows(a: DataFrame, b: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows of each table whose ``columns`` are equal to those of a row of the other, and rarely one of equal hash.

    Only hashes are exchanged to find them. Those that both tables have are written, so that Spark can broadcast them
    where they are few, and the rows stay where they are.
    """
    key = F.xxhash64(*columns).alias("_key")
    shared = materialise(b.select(key).distinct().join(a.select(key), "_key", "left_semi"))[0]
    in_a, in_b = (df.select("*", key).join(shared, "_key", "left_semi").drop("_key") for df in (a, b))
    return in_a, in_b


@dataclass
class IncrementalResult:
    """Outcome of one incremental model run."""

    table: DataFrame  # the staged table after the run
    delta: DataFrame  # rows merged by the run (materialised)
    delta_rows: int
    watermark_before: str
    watermark_after: str


def materialise(df: DataFrame, stamp: str | None = None) -> tuple[DataFrame, int, str | None]:
    """Write ``df`` to the shared work folder; return it as read from there, its row count and greatest ``stamp``.

    Lineage ends here, so a delta used several times is computed once and survives the loss of an executor, and
    Spark plans later joins with its real size.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "delta")
    df.write.parquet(folder)
    df = spark.read.schema(df.schema).parquet(folder)
    aggs = [F.count(F.lit(1)).alias("n")]
    if stamp is not None:
        aggs.append(F.max(stamp).alias("w"))
    row = df.agg(*aggs).first()
    top = format_ntz(row["w"]) if stamp is not None and row["w"] is not None else None
    return df, int(row["n"]), top


def advance(before: str, delta_max: str | None) -> str:
    """The staged table's watermark after merging a delta whose greatest stamp is ``delta_max``."""
    if delta_max is None:
        return before
    return max(before, delta_max, key=lambda s: datetime.fromisoformat(s))


__all__ = [
    "EMPTY_WATERMARK",
    "IncrementalResult",
    "changed_rows",
    "format_ntz",
    "high_watermark",
    "incremental_filter",
    "materialise",
    "merge_upsert",
    "ntz_literal",
    "shared_rows",
    "advance",
]
