"""Stored snapshots, versions, the raw log and account profiles on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagemart.operators.governance import column_tags
from stagemart.plans import snapshots, staging
from stagemart.plans.profiles import PROFILE_TABLE, merge_into_profile
from stagemart.plans.raw_log import store_deliveries
from stagemart.plans.usage import usage_in_window
from stagemart.sources.catalog import Catalog

D, T = dt.date, dt.datetime
SNAPSHOT = (
    "run_date date, snapshot_id bigint, opportunity_id string, account_id string, owner_id string, stage_name string, "
    "amount decimal(18,2), close_date date, created_date timestamp_ntz"
)


def snapshot_rows(spark, rows):
    """``rows`` as (run month, snapshot id, opportunity, stage, amount)."""
    full = [
        (D(2026, m, 1), i, o, "A1", "U1", stage, None if amount is None else Decimal(amount), D(2026, 6, 1), T(2026, 1, 1))
        for m, i, o, stage, amount in rows
    ]
    return spark.createDataFrame(full, SNAPSHOT)


def canon(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_run_date_is_replaced_not_repeated(spark):
    catalog = Catalog.of_run(spark, "snapshots")
    columns = ["run_date", "opportunity_id", "amount"]
    rows = snapshot_rows(spark, [(1, 1, "O1", "PROSPECTING", 5), (2, 2, "O1", "PROSPECTING", 6), (2, 3, "O2", None, None)]).select(columns)
    first = snapshots.store_snapshot(catalog, rows)
    today = rows.where("opportunity_id = 'O2'").withColumn("amount", F.lit(9).cast("decimal(18,2)"))
    for _ in range(2):
        found = snapshots.store_snapshot(catalog, today)
        assert canon(found) == [(D(2026, 1, 1), "O1", Decimal(5)), (D(2026, 2, 1), "O2", Decimal(9))]
    assert first.count() == 3  # a reader of the old history keeps it
    assert column_tags(found.schema) == [("amount", "PII_FINANCIAL", "amount")]
    assert column_tags(snapshots.store_snapshot(Catalog.of_run(spark, "untagged"), rows, env="dev").schema) == []


def test_the_last_written_row_of_a_repeated_run_counts(spark):
    rows = snapshot_rows(spark, [(1, 1, "O1", "PROSPECTING", 5), (1, 9, "O1", "PROSPECTING", 7), (1, 4, "O1", "PROSPECTING", 6)])
    assert [r.snapshot_id for r in snapshots.valid_snapshots(rows).collect()] == [9]


def test_versions_extend_and_rerun(spark):
    months = [
        [("O1", "PROSPECTING", 5), ("O2", None, None), ("O3", "PROSPECTING", 1)],
        [("O1", "PROSPECTING", 5), ("O2", None, None)],
        [("O1", "CLOSED WON", 5), ("O2", None, None), ("O3", "PROSPECTING", 1)],
        [("O1", "PROSPECTING", 5), ("O4", "PROSPECTING", 1)],
    ]
    rows = snapshot_rows(spark, [(m, 0, *r) for m, run in enumerate(months, 1) for r in run])
    whole = canon(snapshots.versions_of(rows))
    assert [r[:3] for r in whole if r[0] == "O3"] == [("O3", D(2026, 1, 1), D(2026, 2, 1)), ("O3", D(2026, 3, 1), D(2026, 4, 1))]
    step = snapshots.versions_of(rows.where("run_date < '2026-03-01'"))
    for month in ("2026-03-01", "2026-04-01", "2026-04-01"):
        step = snapshots.extend_versions(step, rows.where(F.col("run_date") == month), month)
    assert canon(step) == whole
    assert snapshots.versions_of(rows.limit(0)).collect() == []


def test_weight_calibration(spark):
    history = snapshot_rows(
        spark, [(1, i, o, stage, 10) for i, (o, stage) in enumerate([("O1", "PROSPECTING"), ("O2", "PROSPECTING"), ("O3", "PROSPECTING"), ("O4", None), ("O5", ""), ("O6", "CLOSED WON")])]
    )
    now = spark.createDataFrame([("O1", "CLOSED WON"), ("O2", "CLOSED LOST"), ("O4", "PROSPECTING"), ("O5", None)], "opportunity_id string, stage_name string")
    found = {r.stage_name: tuple(r)[2:] for r in snapshots.weight_calibration(history, now).collect()}
    ten, none = Decimal(10), Decimal(0)
    assert found == {
        "PROSPECTING": (Decimal("0.10"), 3, 1, 1, 1, ten, ten, 0.5), None: (Decimal("0.50"), 1, 0, 0, 0, none, none, None),
        "": (Decimal("0.50"), 1, 0, 0, 0, none, none, None),
    }


def test_usage_windows_match_brute_force(spark):
    import random

    rng = random.Random(4)
    views = [(rng.choice("AAAB"), rng.choice(["u1", "u2", "u3", ""]), T(2026, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 60))) for _ in range(300)]
    asked = [(a, D(2026, 1, 1) + dt.timedelta(days=n)) for a in "ABC" for n in range(-2, 75)]
    for days in (1, 4, 30):
        expected = []
        for account, day in asked:
            held = [v for v in views if v[0] == account and day - dt.timedelta(days=days) <= v[2].date() < day]
            expected.append((account, day, len(held), len({v[1] for v in held}), len({v[2].date() for v in held})))
        found = usage_in_window(
            spark.createDataFrame(views, "account_id string, user_id string, event_timestamp timestamp_ntz"),
            spark.createDataFrame(asked + asked[:5], "account_id string, day date"), days,
        )
        assert canon(found) == sorted(expected, key=str)


def test_deliveries_are_stored_once_by_date(spark):
    schema = "event_id string, _filename string, _loaded_at timestamp_ntz"
    catalog = Catalog.of_run(spark, "deliveries")
    first = [("e1", "f1", T(2026, 1, 1, 5)), ("e1", "f1", T(2026, 1, 1, 5)), (None, "f2", T(2026, 1, 2, 5))]
    store_deliveries(catalog, spark.createDataFrame(first, schema))
    more = [*first[:2], ("e3", "f3", T(2026, 1, 1, 23)), ("e4", "f4", T(2026, 1, 3))]
    for _ in range(2):
        log = store_deliveries(catalog, spark.createDataFrame(more, schema))
        assert canon(log.drop("load_date")) == sorted([first[2], *more], key=str)
    assert len(log.where("load_date = '2026-01-03'").collect()) == 1


def test_staging_reads_only_load_dates_since_the_watermark(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/page_view_raw.parquet")
    previous = spark.read.parquet(f"{sf0001}/page_view_staged_prev.parquet")
    log = store_deliveries(Catalog.of_run(spark, "pruned"), raw)
    plan = staging.page_view_winners_after(log, "2026-06-01 00:00:00")._jdf.queryExecution().executedPlan().toString()
    assert "load_date" in plan.split("PartitionFilters: ")[1].split("]")[0]
    assert canon(staging.stage_page_views_incremental(log, previous).table) == canon(staging.stage_page_views_incremental(raw, previous).table)


def test_profile_merges_in_any_order_and_refuses_repeated_accounts(spark):
    start = [("A1", "one", "X", "NY", "S", 5, T(2026, 1, 1)), ("A2", "two", None, None, None, None, None)]
    profile = "account_id string, account_name string, industry string, billing_state string, customer_tier string, views bigint, last_event timestamp_ntz"
    crm = spark.createDataFrame([("A1", "uno", "Y", "CA", None), ("A3", "three", "X", "NY", "S")], profile.split(", views")[0])
    usage = spark.createDataFrame([("A1", 0, None), ("A4", 2, T(2026, 2, 1))], "account_id string, views bigint, last_event timestamp_ntz")
    results = []
    for deltas in ((crm, usage), (usage, crm), (crm, usage, usage, crm)):
        catalog = Catalog.of_run(spark, "profiles")
        catalog.publish(PROFILE_TABLE, spark.createDataFrame(start, profile))
        for delta in deltas:
            found = merge_into_profile(catalog, delta)
        results.append(canon(found))
    assert results[0] == results[1] == results[2]
    assert results[0][0] == ("A1", "uno", "Y", "CA", None, 0, None) and results[0][2] == ("A3", "three", "X", "NY", "S", None, None)
    with pytest.raises(Exception, match="holds this account_id twice"):
        merge_into_profile(catalog, usage.union(usage))
    assert canon(catalog.read(PROFILE_TABLE)) == results[2]
