"""Comparing a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb


def duckdb_over(*folders: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folders."""
    con = duckdb.connect()
    for folder in folders:
        for p in sorted(Path(folder).glob("*.parquet")):
            files = f"{p}/*.parquet" if p.is_dir() else p
            con.execute(f"create view {p.stem} as select * from read_parquet('{files}')")
    return con


def canonical(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("num", str(Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        return ("float", round(v, 9))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canonical(x) for x in v))
    return ("str", str(v))


def rows_of(values) -> Counter:
    return Counter(tuple(canonical(x) for x in row) for row in values)


def diff(spark_df, sql: str, *folders: str, limit: int = 5) -> tuple[list[str], list[str], list, list]:
    """Columns of both sides and up to ``limit`` rows found only in Spark / only in DuckDB."""
    con = duckdb_over(*folders)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck = rows_of(res.fetchall())
    spark = rows_of(tuple(r) for r in spark_df.collect())
    only_spark = list((spark - duck).elements())[:limit]
    only_duck = list((duck - spark).elements())[:limit]
    return list(spark_df.columns), duck_cols, only_spark, only_duck


def assert_same(spark_df, sql: str, *folders: str) -> None:
    s_cols, d_cols, only_spark, only_duck = diff(spark_df, sql, *folders)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert not only_spark and not only_duck, f"rows differ:\nspark only {only_spark}\nduckdb only {only_duck}"
