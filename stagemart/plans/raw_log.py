"""The raw page-view log stored by load date, so that a scheduled run reads only the days since the last one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.operators.incremental import high_watermark, ntz_literal
from stagemart.plans.build import PAGE_VIEWS, SOURCE_PAGE_VIEWS, Build, adopt_previous
from stagemart.plans.staging import LOAD_DATE, LOAD_STAMP
from stagemart.sources.catalog import Catalog
from stagemart.sources.tables import Sources

LOG_TABLE = "page_view_log"
DELIVERY = ["_filename", LOAD_STAMP]


def store_deliveries(catalog: Catalog, raw: DataFrame) -> DataFrame:
    """Add raw page views to the published log, unchanged, under their load date.

    A delivery (file and load time) that is stored already is replaced as a whole, so storing it again repeats no row.
    Only the load dates of ``raw`` are read and written.
    """
    new = raw.withColumn(LOAD_DATE, F.to_date(LOAD_STAMP))
    stored = catalog.read(LOG_TABLE)
    if stored is None:
        return catalog.publish(LOG_TABLE, new, by=LOAD_DATE)
    dates = [r[0] for r in new.select(LOAD_DATE).distinct().collect()]
    others = stored.where(F.col(LOAD_DATE).isin(dates)).join(new.select(DELIVERY).distinct(), DELIVERY, "left_anti")
    return catalog.publish(LOG_TABLE, others.select(new.columns).unionByName(new), by=LOAD_DATE, replaced=list(map(str, dates)))


def log_by_date(log: DataFrame, watermark: str) -> DataFrame:
    """Rows, delivery files and rows after ``watermark`` for each load date of the log."""
    return log.groupBy(LOAD_DATE).agg(
        F.count("*").alias("rows"), F.countDistinct("_filename").alias("delivery_files"),
        F.count_if(F.col(LOAD_STAMP) > ntz_literal(watermark)).alias("pending_rows"),
    )


def partition_page_view_log(spark: SparkSession, folder: str) -> DataFrame:
    """Store the log by load date, tell what each date holds and what still awaits staging, then stage it from the log."""
    src, catalog = Sources(spark, folder), Catalog.of_run(spark, "log")
    log = store_deliveries(catalog, src.page_views_raw)
    adopt_previous(catalog, folder)
    found = log_by_date(log, high_watermark(catalog.read(PAGE_VIEWS), LOAD_STAMP))
    Build(catalog, {SOURCE_PAGE_VIEWS: log}).run_model(PAGE_VIEWS)
    return found
