"""Tables that any session finds by name and that change in one step.

A published table is a catalog view. A new version is written to a folder of its own and registered as a table;
then the view is pointed at it, which is a single change in the catalog. Until then, and if the write stops half-way,
readers keep the version before, and sessions that already read it are not disturbed. With a metastore
(``spark.sql.catalogImplementation=hive``) names outlive the application, so one run continues from the last.
Old versions stay until they are dropped.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from stagemart.sources.store import new_run_dir


class Catalog:
    """The published tables of one database."""

    def __init__(self, spark: SparkSession, database: str, folder: str | None = None):
        self.spark, self.database = spark, database
        place = f" location '{folder}'" if folder else ""
        spark.sql(f"create database if not exists `{database}`{place}")

    @classmethod
    def of_run(cls, spark: SparkSession, purpose: str) -> Catalog:
        """A new database for one run, kept in the shared work folder."""
        return cls(spark, f"{purpose}_{uuid.uuid4().hex[:12]}", new_run_dir(spark, purpose))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame | None:
        """The version published now, or None if there is none yet."""
        return self.spark.table(self.name(table)) if self.exists(table) else None

    def write(self, table: str, df: DataFrame, by: str | None = None, replaced: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``table`` and return its name; readers do not see it yet.

        With ``by``, the version has one folder for each value of that column. If ``replaced`` is given, ``df`` holds
        the new content of these parts only, and all other parts of the published version are taken over
        as they are, without reading them.
        """
        version = f"{table}__{uuid.uuid4().hex[:12]}"
        folder = self.spark.catalog.getDatabase(self.database).locationUri
        writer = df.hint("rebalance", by).write.partitionBy(by) if by else df.write
        writer.format("parquet").option("path", f"{folder}/{version}").saveAsTable(self.name(version))
        if by and replaced is not None:
            kept = {value: where for value, where in self._parts(table, by).items() if value not in replaced}
            if kept:
                parts = " ".join(f"partition (`{by}` = '{value}') location '{where}'" for value, where in sorted(kept.items()))
                self.spark.sql(f"alter table {self.name(version)} add if not exists {parts}")
        return version

    def switch(self, table: str, version: str) -> None:
        """Point the readers of ``table`` at a written version."""
        self._point(table, self.name(version))

    def adopt(self, table: str, path: str) -> None:
        """Publish a Parquet table that exists already, without copying it."""
        self._point(table, f"parquet.`{path}`")

    def publish(self, table: str, df: DataFrame, by: str | None = None, replaced: list[str] | None = None) -> DataFrame:
        """Write ``df``, switch readers to it, and return it as they see it."""
        self.switch(table, self.write(table, df, by, replaced))
        return self.read(table)

    def is_parted(self, table: str, by: str) -> bool:
        """Whether the published version has folders by ``by``."""
        return self.exists(table) and bool(self._parts(table, by))

    def _parts(self, table: str, by: str) -> dict[str, str]:
        found = {}
        for file in self.read(table).inputFiles():
            folder = unquote(file.rsplit("/", 1)[0])
            if f"/{by}=" in folder:
                found[folder.rsplit("=", 1)[1]] = folder
        return found

    def _point(self, table: str, source: str) -> None:
        self.spark.sql(f"{'alter' if self.exists(table) else 'create'} view {self.name(table)} as select * from {source}")
