"""Intermediate tables on the shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from stagemart.sources.store import new_run_dir

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame) -> DataFrame:
    """``df`` as read back from Parquet: lineage ends here, and Spark knows the size, so small tables are broadcast.

    Once the table is written nothing reads the shuffle files behind it, so Spark removes them at once.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "table")
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def drop_saved(*tables: DataFrame) -> None:
    """Remove tables that ``saved`` returned, when every table made from them is written."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
