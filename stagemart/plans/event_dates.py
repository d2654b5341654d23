"""Page views kept by event date, so that an upsert rewrites only the dates it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagemart.operators.incremental import materialise, merge_upsert, shared_rows
from stagemart.plans.staging import PAGE_VIEW_KEY
from stagemart.sources.catalog import Catalog

EVENT_DATE = "_event_date"


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the partition column of published page views: the calendar date of the event."""
    return df.withColumn(EVENT_DATE, F.to_date("event_timestamp").cast("string"))


def held_events(delta: DataFrame, previous: DataFrame) -> DataFrame:
    """Key and event time of the rows of ``previous`` that an upsert of ``delta`` replaces, written so that Spark knows their size."""
    held, new = shared_rows(previous.select(PAGE_VIEW_KEY, "event_timestamp"), delta.select(PAGE_VIEW_KEY), [PAGE_VIEW_KEY])
    return materialise(held.join(new, PAGE_VIEW_KEY, "left_semi"))[0]


def touched_event_dates(delta: DataFrame, held: DataFrame) -> list[str]:
    """Event dates an upsert of ``delta`` changes: those of its rows and of the ``held`` rows it replaces, one value per calendar day."""
    dates = delta.select("event_timestamp").unionByName(held.select("event_timestamp"))
    rows = dates.select(F.to_date("event_timestamp").cast("string").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows if r["d"] is not None)


def changed_dates(catalog: Catalog, table: str, delta: DataFrame) -> tuple[DataFrame, dict]:
    """What ``Catalog.write`` needs to upsert ``delta`` into the published page views: rows by event date, and where they go.

    Once the table is kept by event date, only the dates where the delta changes rows are read and written.
    """
    stored = catalog.read(table)
    held = held_events(delta, stored)
    if not catalog.is_parted(table, EVENT_DATE):
        return with_event_date(merge_upsert(stored, delta, PAGE_VIEW_KEY, held)), {"by": EVENT_DATE}
    dates = touched_event_dates(delta, held)
    before = stored.where(F.col(EVENT_DATE).isin(dates)).drop(EVENT_DATE)
    return with_event_date(merge_upsert(before, delta, PAGE_VIEW_KEY, held)), {"by": EVENT_DATE, "replaced": dates}
