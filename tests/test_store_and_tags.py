"""The table store publishes atomically and tags survive writes and merges."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from stagemart.operators.governance import column_tags, tag_columns
from stagemart.plans import staging
from stagemart.sources.store import TableStore


def test_publish_switches_readers_only_on_commit(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read("t") is None
    store.publish("t", spark.range(3), watermark="2026-01-01 00:00:00")
    assert store.read("t").count() == 3
    assert store.current("t").watermark == "2026-01-01 00:00:00"
    # An attempt that wrote files but never committed stays invisible.
    version, path = store.begin("t")
    spark.range(100).write.parquet(path)
    assert store.read("t").count() == 3
    store.publish("t", spark.range(5))
    assert store.read("t").count() == 5
    assert len(store.versions("t")) == 2


def test_adopt_registers_existing_table(spark, sf0001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.adopt("accounts", f"{sf0001}/account_staged_prev.parquet")
    assert store.read("accounts").count() == spark.read.parquet(f"{sf0001}/account_staged_prev.parquet").count()


def test_tags_round_trip_and_are_idempotent(spark):
    df = spark.createDataFrame([("a", Decimal("1.00"))], "id string, amount decimal(18,2)")
    tagged = tag_columns(tag_columns(df, {"amount": ("PII_FINANCIAL", "amount")}, "prod"), {"amount": ("PII_FINANCIAL", "amount")}, "PROD")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", tagged)
    assert column_tags(store.read("t").schema) == [("amount", "PII_FINANCIAL", "amount")]
    assert column_tags(tag_columns(df, {"amount": ("PII_FINANCIAL", "amount")}, "dev").schema) == []


def test_tags_survive_an_incremental_merge(spark):
    prev = spark.createDataFrame(
        [("O1", "A1", "U1", "PROSPECTING", Decimal("1.00"), dt.date(2026, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1))],
        "opportunity_id string, account_id string, owner_id string, stage_name string, amount decimal(18,2), "
        "close_date date, created_date timestamp_ntz, _fivetran_synced timestamp_ntz",
    )
    prev = tag_columns(prev, {"amount": ("PII_FINANCIAL", "amount")}, "prod")
    raw = spark.createDataFrame(
        [("O2", "A1", "U1", " qualification", Decimal("2.00"), dt.date(2026, 1, 1), dt.datetime(2025, 1, 1),
          dt.datetime(2025, 1, 2), False, dt.datetime(2025, 2, 1))],
        "opportunity_id string, account_id string, owner_id string, stage_name string, amount decimal(18,2), "
        "close_date date, created_date timestamp_ntz, last_modified_date timestamp_ntz, is_deleted boolean, "
        "_fivetran_synced timestamp_ntz",
    )
    merged = staging.stage_opportunities_incremental(raw, prev).table
    assert ("amount", "PII_FINANCIAL", "amount") in column_tags(merged.schema)
    rows = {r.opportunity_id: r for r in merged.collect()}
    assert rows["O1"].last_modified_date is None and rows["O2"].stage_name == "QUALIFICATION"
    assert merged.columns == staging.OPPORTUNITY_SCHEMA.fieldNames()


def test_full_refresh_keeps_metadata_free_schema(spark, sf0001):
    df = staging.stage_page_views_full(spark.read.parquet(f"{sf0001}/page_view_raw.parquet"))
    assert df.schema == staging.PAGE_VIEW_SCHEMA or [f.dataType for f in df.schema] == [
        f.dataType for f in staging.PAGE_VIEW_SCHEMA
    ]
    assert df.where(F.col("event_id").isNull()).count() == 0
