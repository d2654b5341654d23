"""Scans of the raw replica tables, the raw page-view log and previously staged tables.

Tables are Parquet folders or files named ``<folder>/<name>.parquet``. Scans select nothing
themselves: callers project and filter, and Catalyst pushes both into the Parquet reader.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# Replica of the sales system (one row per record, current state).
ACCOUNT_RAW = "crm_account"
OPPORTUNITY_RAW = "crm_opportunity"
# Append-only product page-view log as landed from delivery files.
PAGE_VIEW_RAW = "page_view_raw"
# Staged tables as the previous staging run left them.
ACCOUNT_STAGED_PREV = "account_staged_prev"
OPPORTUNITY_STAGED_PREV = "opportunity_staged_prev"
PAGE_VIEW_STAGED_PREV = "page_view_staged_prev"
# Staged opportunities as earlier runs left them, one snapshot for each run date.
OPPORTUNITY_STAGED_HISTORY = "opportunity_staged_history"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_model(spark: SparkSession, location: str) -> DataFrame:
    """Read a built table from its location (a Parquet folder or file)."""
    return spark.read.parquet(location)


def write_table(df: DataFrame, location: str) -> None:
    """Replace the table at ``location`` with ``df``.

    Overwriting a location that the same plan reads would delete its input before the plan has run,
    so that is refused; publish a new version through ``TableStore`` instead.
    """
    target = _bare_path(location)
    if any(_bare_path(f) == target or _bare_path(f).startswith(target + "/") for f in df.inputFiles()):
        raise ValueError(f"refusing to overwrite {location}: the result is computed from it")
    df.write.mode("overwrite").parquet(location)


def _bare_path(path: str) -> str:
    """``path`` without its file-system scheme (``file:``, ``hdfs:`` ...) and trailing slash."""
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", path):
        path = path.split(":", 1)[1]
    return "/" + path.lstrip("/").rstrip("/")


class Sources:
    """The six input tables of one environment, read lazily from ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return scan_raw(self.spark, self.folder, name)

    @property
    def accounts_raw(self) -> DataFrame:
        return self._read(ACCOUNT_RAW)

    @property
    def opportunities_raw(self) -> DataFrame:
        return self._read(OPPORTUNITY_RAW)

    @property
    def page_views_raw(self) -> DataFrame:
        return self._read(PAGE_VIEW_RAW)

    @property
    def accounts_prev(self) -> DataFrame:
        return self._read(ACCOUNT_STAGED_PREV)

    @property
    def opportunities_prev(self) -> DataFrame:
        return self._read(OPPORTUNITY_STAGED_PREV)

    @property
    def page_views_prev(self) -> DataFrame:
        return self._read(PAGE_VIEW_STAGED_PREV)

    @property
    def opportunity_history(self) -> DataFrame:
        return self._read(OPPORTUNITY_STAGED_HISTORY)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
