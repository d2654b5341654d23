"""Keeping one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagemart.operators.incremental import materialise


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row of each ``key`` under ``order`` (give descending columns for "latest").

    Filtering ``row_number() == 1`` lets Catalyst plan a partial top-1 before the shuffle on ``key``
    and a final one after it, so repeated rows of a key are reduced on the map side.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_of_repeated(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The rows of ``latest_per_key``, for a table in which most keys occur once.

    Hashes of the keys are counted first. Only rows whose hash repeats are exchanged and sorted, and what is left of them is
    written; all others stay where they are. Later filters are not moved below the result, where they would compute costly
    columns a second time.
    """
    hashed = df.withColumn("_key", F.xxhash64(key))
    repeated = materialise(hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key"))[0]
    once = hashed.join(repeated, "_key", "left_anti").select(F.inline(F.array(F.struct(*df.columns))))
    latest = materialise(latest_per_key(hashed.join(repeated, "_key", "left_semi").drop("_key"), key, order))[0]
    return once.unionByName(latest)
