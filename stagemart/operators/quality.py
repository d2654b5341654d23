"""Declared data checks and the output contract of a published table.

Each check returns its violations as a DataFrame (empty means pass), and ``*_failures`` gives the
failure count as a one-row aggregate so many checks can be evaluated in one job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL ``column`` that matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: list[str], count_name: str = "n") -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact comparison), with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


# -- failure counts, one row each ----------------------------------------------------------------
def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    """Number of NULL rows."""
    return df.agg(F.count(F.when(F.col(column).isNull(), 1)).cast("bigint").alias("failures"))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-NULL values occurring twice or more."""
    return check_unique(df, column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def key_profile(df: DataFrame, column: str) -> DataFrame:
    """One row with both key checks from a single grouping on ``column``: ``nulls`` (NULL rows)
    and ``duplicated`` (distinct non-NULL values occurring twice or more)."""
    c = F.col(column)
    g = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(
        F.coalesce(F.sum(F.when(c.isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(F.when(c.isNotNull() & (F.col("_n") > 1), 1)).cast("bigint").alias("duplicated"),
    )


def relationships_failures(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Number of child rows whose non-NULL key is absent from the parent."""
    return check_relationships(child, column, parent, field).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


def accepted_values_failures(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Number of distinct non-NULL values outside the list."""
    return check_accepted_values(df, column, values).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))


# -- output contract -----------------------------------------------------------------------------
class ContractViolation(Exception):
    """Raised when a table does not match its declared columns and types."""


@dataclass
class ContractLine:
    position: int | None
    column_name: str
    expected_type: str | None
    actual_type: str | None
    ok: bool


def contract_lines(schema: T.StructType, contract: T.StructType) -> list[ContractLine]:
    """Compare names and types (nullability and metadata ignored, names case-sensitive).

    One line per declared column in declared order, then one per extra column of ``schema``.
    """
    actual = {f.name: f.dataType for f in schema.fields}
    lines = []
    for i, f in enumerate(contract.fields, start=1):
        a = actual.get(f.name)
        lines.append(
            ContractLine(i, f.name, f.dataType.simpleString(), None if a is None else a.simpleString(), a == f.dataType)
        )
    declared = set(contract.fieldNames())
    for f in schema.fields:
        if f.name not in declared:
            lines.append(ContractLine(None, f.name, None, f.dataType.simpleString(), False))
    return lines


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    """Refuse a table unless every declared column is present with its type and nothing extra is.

    ``DataFrame.to(schema)`` would silently cast, drop and add columns, so the schemas are compared
    here instead. Returns ``df`` with columns in contract order.
    """
    bad = [line for line in contract_lines(df.schema, contract) if not line.ok]
    if bad:
        detail = ", ".join(f"{b.column_name}: expected {b.expected_type}, got {b.actual_type}" for b in bad)
        raise ContractViolation(f"table does not match its contract: {detail}")
    return df.select(*contract.fieldNames())
