"""Row filters and projections that turn raw rows into staged rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_projection(df: DataFrame, columns: list[tuple[str | Column, T.DataType | str, str]]) -> DataFrame:
    """Select, cast and name columns: ``(source column or expression, type, output name)``."""
    out = []
    for source, dtype, name in columns:
        c = F.col(source) if isinstance(source, str) else source
        out.append(c.cast(dtype).alias(name))
    return df.select(*out)


def drop_restricted(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep restricted columns (such as account ``arr``) out of a staged table."""
    return df.drop(*columns)


def drop_soft_deleted(df: DataFrame, flag: str = "is_deleted") -> DataFrame:
    """Keep rows whose delete flag is false; true and NULL are both dropped."""
    return df.where(~F.col(flag))


def require_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL.

    Written as ``IsNotNull`` terms (not ``dropna``) so that the Parquet scan receives them.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def carry_lineage(df: DataFrame, file_column: str = "_filename", loaded_column: str = "_loaded_at") -> DataFrame:
    """Carry the delivery file as ``_source_file`` and the load time as ``_loaded_at``."""
    out = df.withColumnRenamed(file_column, "_source_file")
    return out if loaded_column == "_loaded_at" else out.withColumnRenamed(loaded_column, "_loaded_at")
