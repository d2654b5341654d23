"""Reruns, restarts and the set-based replay of hourly loads, against running the load one by one."""

import datetime as dt

from pyspark.sql import functions as F

from stagemart.operators.incremental import merge_upsert
from stagemart.plans import staging
from stagemart.plans.build import PAGE_VIEWS, SOURCE_PAGE_VIEWS, Build
from stagemart.plans.event_dates import held_events, touched_event_dates
from stagemart.sources.catalog import Catalog

RAW = "event_id string, account_id string, event_timestamp timestamp_ntz, payload string, _filename string, _loaded_at timestamp_ntz"
T = dt.datetime


def payload(page="/a", user='"u1"', browser='"chrome"'):
    """A made-up page-view payload."""
    u = "" if user is None else f'"user_id":{user},'
    return '{' + u + f'"page_name":"{page}","session_id":"s","properties":{{"module":"m","browser":{browser},"duration_ms":1}}}}'


def one_by_one(raw, prev):
    """The definition: one incremental run after each distinct load time, in order."""
    w0 = prev.agg(F.max("_loaded_at")).first()[0]
    times = [r[0] for r in raw.where(F.col("_loaded_at") > F.lit(w0)).select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    state = prev
    for t in times:
        upto = raw.where(F.col("_loaded_at") <= F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz"))
        state = staging.stage_page_views_incremental(upto, state).table.checkpoint()
    return state


def canon(df):
    return sorted(tuple(r) for r in df.collect())


def small_log(spark):
    """A made-up raw log: re-deliveries, older versions, a rejected row and repeats within a load."""
    prev = spark.createDataFrame(
        [("E1", "A", "u1", T(2026, 5, 1, 10), "/a", "s", "m", "chrome", 1, "f0", T(2026, 5, 1, 11))],
        staging.PAGE_VIEW_SCHEMA,
    )
    day = lambda h: T(2026, 5, 2, h)
    rows = [
        # Load 1: an identical re-delivery of E1 (nothing to merge: the watermark stays).
        ("E1", "A", T(2026, 5, 1, 10), payload(), "f1", day(1)),
        # Load 2: an older version of E1. Read together with load 1, load 1's row still wins.
        ("E1", "A", T(2026, 5, 1, 9), payload("/old"), "f2", day(2)),
        ("E2", "A", T(2026, 5, 2, 1), payload("/b"), "f2", day(2)),
        # Load 3: only a rejected row.
        ("E3", "A", T(2026, 5, 2, 2), payload(user=None), "f3", day(3)),
        # Load 4: a corrected version of E2 (changed page name).
        ("E2", "A", T(2026, 5, 2, 1), payload("/c"), "f4", day(4)),
        # Load 5: the same event twice in one load; the later event time wins.
        ("E4", "B", T(2026, 5, 2, 3), payload("/x"), "f5", day(5)),
        ("E4", "B", T(2026, 5, 2, 4), payload("/y"), "f5", day(5)),
        # Load 6: identical re-delivery of E4's winner, then load 7 an older E4 version.
        ("E4", "B", T(2026, 5, 2, 4), payload("/y"), "f6", day(6)),
        ("E4", "B", T(2026, 5, 2, 2), payload("/z"), "f7", day(7)),
        ("E5", "B", T(2026, 5, 2, 5), payload("/q", browser='"NA"'), "f7", day(7)),
    ]
    return spark.createDataFrame(rows, RAW), prev


def published(spark, prev):
    catalog = Catalog.of_run(spark, "loads")
    catalog.publish(PAGE_VIEWS, prev)
    return catalog


def test_rerun_reads_only_after_the_new_watermark(spark):
    raw, prev = small_log(spark)
    build = Build(published(spark, prev), {SOURCE_PAGE_VIEWS: raw})
    first = canon(build.run_model(PAGE_VIEWS).table)
    assert first == canon(staging.stage_page_views_incremental(raw, prev).table)
    again = build.run_model(PAGE_VIEWS)
    assert canon(again.table) == first and again.result.watermark_before == "2026-05-02 07:00:00"


def test_stopped_write_is_invisible_and_restart_completes(spark):
    raw, prev = small_log(spark)
    catalog = published(spark, prev)
    catalog.write(PAGE_VIEWS, staging.stage_page_views_incremental(raw, prev).delta)
    assert canon(catalog.read(PAGE_VIEWS)) == canon(prev)
    run = Build(catalog, {SOURCE_PAGE_VIEWS: raw}).run_model(PAGE_VIEWS)
    assert canon(run.table) == canon(staging.stage_page_views_incremental(raw, prev).table)


def test_an_upsert_leaves_out_only_the_rows_it_replaces(spark):
    stored = spark.createDataFrame([(k, dt.datetime(2026, 1, d)) for k, d in (("a", 1), ("b", 2), ("c", 3))], "event_id string, event_timestamp timestamp_ntz")
    delta = spark.createDataFrame([("b", dt.datetime(2026, 1, 5)), ("d", dt.datetime(2026, 1, 6))], stored.schema)
    held = held_events(delta, stored)
    assert [tuple(r) for r in held.collect()] == [("b", dt.datetime(2026, 1, 2))]
    assert touched_event_dates(delta, held) == ["2026-01-02", "2026-01-05", "2026-01-06"]
    assert sorted(map(tuple, merge_upsert(stored, delta, "event_id", held).collect())) == sorted(map(tuple, merge_upsert(stored, delta, "event_id").collect()))
