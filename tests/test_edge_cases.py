"""Edge cases of the staging models and the mart, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stagemart.functions.measures import days_to_close, stage_bucket, weighted_amount
from stagemart.functions.text import clean_string
from stagemart.operators.dedup import latest_of_repeated
from stagemart.operators.governance import is_visible, mask_columns
from stagemart.operators.quality import check_not_null, check_unique
from stagemart.plans import staging
from stagemart.plans.mart import pipeline_mart

RAW_PV = "event_id string, account_id string, event_timestamp timestamp_ntz, payload string, _filename string, _loaded_at timestamp_ntz"
T = dt.datetime


def pv(spark, rows):
    return spark.createDataFrame(rows, RAW_PV)


# Page-view payloads below are made up for the tests, including deliberately broken JSON.
def payload(user='"u1"', page="/home", browser='"chrome"', duration="100"):
    parts = []
    if user is not None:
        parts.append(f'"user_id":{user}')
    parts.append(f'"page_name":"{page}"')
    parts.append('"session_id":"s1"')
    parts.append(f'"properties":{{"module":"core","browser":{browser},"duration_ms":{duration}}}')
    return "{" + ",".join(parts) + "}"


def test_clean_string(spark):
    df = spark.createDataFrame([("  negotiation ",), ("  ",), (None,), ("straße",), ("\tx ",)], "s string")
    got = [r[0] for r in df.select(clean_string("s")).collect()]
    assert got == ["NEGOTIATION", "", None, "STRASSE", "\tX"]


def test_soft_delete_drops_true_and_null(spark):
    raw = spark.createDataFrame(
        [("o1", False), ("o2", True), ("o3", None)], "opportunity_id string, is_deleted boolean"
    )
    assert [r[0] for r in staging.drop_soft_deleted(raw).collect()] == ["o1"]


def test_required_user_id(spark):
    # Made-up rows: a missing, null, empty, quoted-null and numeric user_id, a repeated key,
    # a payload cut short and a key spelt in the wrong case.
    rows = [
        ("e1", "a", T(2026, 1, 1, 10), payload(user=None), "f1", T(2026, 1, 1, 11)),
        ("e2", "a", T(2026, 1, 1, 10), payload(user="null"), "f1", T(2026, 1, 1, 11)),
        ("e3", "a", T(2026, 1, 1, 10), payload(user='""'), "f1", T(2026, 1, 1, 11)),
        ("e4", "a", T(2026, 1, 1, 10), payload(user='"null"'), "f1", T(2026, 1, 1, 11)),
        ("e5", "a", T(2026, 1, 1, 10), payload(user="42"), "f1", T(2026, 1, 1, 11)),
        ("e6", "a", T(2026, 1, 1, 10), '{"user_id":"a","user_id":"b"}', "f1", T(2026, 1, 1, 11)),
        ("e7", "a", T(2026, 1, 1, 10), '{"user_id":"x"', "f1", T(2026, 1, 1, 11)),
        ("e8", "a", T(2026, 1, 1, 10), payload(user=None).replace('"page_name"', '"User_Id":"u","page_name"'), "f1", T(2026, 1, 1, 11)),
    ]
    got = {r.event_id: r.user_id for r in staging.stage_page_views_full(pv(spark, rows)).collect()}
    assert got == {"e3": "", "e4": "null", "e5": "42"}


def test_duration_rounding_and_large_values(spark):
    rows = [
        ("e1", "a", T(2026, 1, 1), payload(duration="1234.5"), "f", T(2026, 1, 2)),
        ("e2", "a", T(2026, 1, 1), payload(duration="3000000001"), "f", T(2026, 1, 2)),
        ("e3", "a", T(2026, 1, 1), payload(duration="null"), "f", T(2026, 1, 2)),
    ]
    got = {r.event_id: r.duration_ms for r in staging.stage_page_views_full(pv(spark, rows)).collect()}
    assert got == {"e1": 1235, "e2": 3000000001, "e3": None}


def test_filter_before_dedup(spark):
    rows = [
        ("e1", "a", T(2026, 1, 1, 10), payload(), "f1", T(2026, 1, 2)),
        ("e1", "a", T(2026, 1, 1, 11), payload(user=None), "f2", T(2026, 1, 3)),
    ]
    out = staging.stage_page_views_full(pv(spark, rows)).collect()
    assert [(r.event_id, r.event_timestamp) for r in out] == [("e1", T(2026, 1, 1, 10))]


def test_dedup_prefers_event_time_within_a_run(spark):
    rows = [
        ("e1", "a", T(2026, 1, 1, 10), payload(page="/ten"), "f1", T(2026, 1, 1)),
        ("e1", "a", T(2026, 1, 1, 9), payload(page="/nine"), "f2", T(2026, 1, 2)),
    ]
    out = staging.stage_page_views_full(pv(spark, rows)).collect()
    assert [r.page_name for r in out] == ["/ten"]


def test_dedup_ties_broken_by_file_then_payload(spark):
    rows = [
        ("e1", "a", T(2026, 1, 1, 10), payload(page="/a"), "f1", T(2026, 1, 2)),
        ("e1", "a", T(2026, 1, 1, 10), payload(page="/b"), "f2", T(2026, 1, 2)),
        ("e2", "a", T(2026, 1, 1, 10), payload(page="/a"), "f1", T(2026, 1, 2)),
        ("e2", "a", T(2026, 1, 1, 10), payload(page="/b"), "f1", T(2026, 1, 2)),
    ]
    got = {r.event_id: (r.page_name, r._source_file) for r in staging.stage_page_views_full(pv(spark, rows)).collect()}
    assert got == {"e1": ("/b", "f2"), "e2": ("/b", "f1")}


def staged(spark, rows):
    return spark.createDataFrame(rows, staging.PAGE_VIEW_SCHEMA)


def test_late_version_in_a_later_run_replaces(spark):
    prev = staged(spark, [("e1", "a", "u1", T(2026, 1, 1, 10), "/ten", "s1", "core", "chrome", 100, "f1", T(2026, 1, 1))])
    raw = pv(spark, [("e1", "a", T(2026, 1, 1, 9), payload(page="/nine"), "f2", T(2026, 1, 2))])
    out = staging.stage_page_views_incremental(raw, prev).table.collect()
    assert [(r.page_name, r.event_timestamp) for r in out] == [("/nine", T(2026, 1, 1, 9))]


def test_sentinel_hides_null_to_na_change(spark):
    prev = staged(spark, [("e1", "a", "u1", T(2026, 1, 1, 10), "/home", "s1", "core", None, None, "f1", T(2026, 1, 1))])
    raw = pv(spark, [("e1", "a", T(2026, 1, 1, 10), payload(browser='"NA"', duration="0"), "f2", T(2026, 1, 2))])
    run = staging.stage_page_views_incremental(raw, prev)
    assert run.delta_rows == 0
    out = run.table.collect()
    assert [(r.browser, r.duration_ms, r._loaded_at) for r in out] == [(None, None, T(2026, 1, 1))]


def test_watermark_is_strict_and_empty_target_loads_all(spark):
    prev = spark.createDataFrame(
        [("A1", "n", "X", "S", "T", T(2020, 1, 1), T(2024, 2, 1))], staging.ACCOUNT_SCHEMA
    )
    raw = spark.createDataFrame(
        [("A2", "n2", "x", "S", "t", Decimal("1.00"), T(2020, 1, 1), T(2024, 2, 1))],
        "account_id string, account_name string, industry string, billing_state string, customer_tier string, "
        "arr decimal(18,2), created_date timestamp_ntz, _fivetran_synced timestamp_ntz",
    )
    assert [r.account_id for r in staging.stage_accounts_incremental(raw, prev).table.collect()] == ["A1"]
    empty = prev.limit(0)
    out = staging.stage_accounts_incremental(raw, empty).table.collect()
    assert [(r.account_id, r.industry, r.customer_tier) for r in out] == [("A2", "X", "T")]
    assert "arr" not in staging.stage_accounts_full(raw).columns


def test_rerun_is_not_a_no_op(spark):
    prev = staged(spark, [("E1", "a", "u1", T(2026, 1, 1, 10), "/home", "s1", "core", "chrome", 100, "f1", T(2026, 1, 1))])
    raw = pv(
        spark,
        [
            ("E1", "a", T(2026, 1, 1, 10), payload(), "f2", T(2026, 1, 2)),
            ("E2", "a", T(2026, 1, 1, 10), payload(), "f2", T(2026, 1, 2)),
            ("E1", "a", T(2026, 1, 1, 9), payload(), "f3", T(2026, 1, 3)),
        ],
    )
    first = staging.stage_page_views_incremental(raw, prev)
    rows = {r.event_id: r.event_timestamp for r in first.table.collect()}
    assert rows == {"E1": T(2026, 1, 1, 10), "E2": T(2026, 1, 1, 10)}
    assert sorted(r.event_id for r in first.delta.collect()) == ["E2"]
    second = staging.stage_page_views_incremental(raw, first.table)
    rows = {r.event_id: r.event_timestamp for r in second.table.collect()}
    assert rows == {"E1": T(2026, 1, 1, 9), "E2": T(2026, 1, 1, 10)}


def test_days_to_close(spark):
    df = spark.createDataFrame(
        [(T(2026, 1, 1, 23, 30), dt.date(2026, 1, 2)), (T(2026, 1, 5), dt.date(2026, 1, 2)), (T(2026, 1, 5), None)],
        "created timestamp_ntz, close date",
    )
    assert [r[0] for r in df.select(days_to_close("created", "close")).collect()] == [1, -3, None]


@pytest.mark.parametrize(
    "stage, amount, bucket, weighted",
    [
        ("PROSPECTING", "100.00", "Early Stage", "10.00"),
        ("QUALIFICATION", "0.10", "Early Stage", "0.03"),
        ("QUALIFICATION", "-0.10", "Early Stage", "-0.03"),
        ("NEGOTIATION", "100.00", "Late Stage", "60.00"),
        ("CLOSED WON", "100.00", "Closed", "100.00"),
        ("CLOSED LOST", "100.00", "Closed", "0.00"),
        ("PROPOSAL", "100.00", "Late Stage", "50.00"),
        (None, "100.00", "Late Stage", "50.00"),
        ("CLOSED LOST", None, "Closed", None),
    ],
)
def test_bucket_and_weight(spark, stage, amount, bucket, weighted):
    df = spark.createDataFrame([(stage, None if amount is None else Decimal(amount))], "stage string, amount decimal(18,2)")
    r = df.select(stage_bucket("stage").alias("b"), weighted_amount("amount", "stage").alias("w")).first()
    assert r.b == bucket
    assert r.w == (None if weighted is None else Decimal(weighted))


def test_orphan_keeps_null_account_context(spark):
    opps = spark.createDataFrame(
        [("O1", "A-missing", "U1", "PROSPECTING", Decimal("10.00"), dt.date(2026, 1, 2), T(2026, 1, 1), None, T(2026, 1, 1))],
        staging.OPPORTUNITY_SCHEMA,
    )
    accts = spark.createDataFrame([("A1", "n", "X", "S", "T", T(2020, 1, 1), T(2024, 1, 1))], staging.ACCOUNT_SCHEMA)
    r = pipeline_mart(opps, accts).first()
    assert (r.account_name, r.industry, r.customer_tier, r.billing_state) == (None, None, None, None)
    assert r.opportunity_id == "O1"


def test_key_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert check_not_null(df, "k").count() == 2
    assert [tuple(r) for r in check_unique(df, "k").collect()] == [("a", 2)]


@pytest.mark.parametrize(
    "role, amount_visible, arr_visible",
    [("ADMIN", True, True), ("developer ", True, False), ("ANALYST", True, False), ("READER", False, False),
     ("unknown", False, False), (None, False, False)],
)
def test_mask_matrix(spark, role, amount_visible, arr_visible):
    assert is_visible("amount", role) == amount_visible
    assert is_visible("arr", role) == arr_visible
    df = spark.createDataFrame([("x", Decimal("1.00"), Decimal("2.00"))], "id string, amount decimal(18,2), arr decimal(18,2)")
    r = mask_columns(df, role, {"amount": "amount", "arr": "arr"}).first()
    assert (r.amount is not None, r.arr is not None, r.id) == (amount_visible, arr_visible, "x")


def test_write_table_refuses_to_overwrite_its_own_input(spark, tmp_path):
    from stagemart.sources.tables import write_table

    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(ValueError):
        write_table(df.where("id > 0"), path)
    write_table(spark.range(5), str(tmp_path / "u"))
    assert spark.read.parquet(str(tmp_path / "u")).count() == 5


def test_merge_keeps_columns_that_only_the_target_has(spark):
    from stagemart.operators.incremental import merge_upsert

    target = spark.createDataFrame([("a", 1, "kept"), ("b", 2, "kept too"), (None, 3, "no key")], "k string, n int, own string")
    delta = spark.createDataFrame([("a", 10, T(2026, 1, 1)), ("c", 30, None), (None, 40, None)], "k string, n int, t timestamp_ntz")
    out = merge_upsert(target, delta, "k")
    assert out.columns == ["k", "n", "t", "own"] and out.schema["t"].dataType.simpleString() == "timestamp_ntz"
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", 10, T(2026, 1, 1), "kept"), ("b", 2, None, "kept too"), ("c", 30, None, None), (None, 3, None, "no key"), (None, 40, None, None)],
        key=str,
    )


def test_merge_refuses_a_key_that_comes_twice(spark):
    from stagemart.operators.incremental import merge_upsert

    target = spark.createDataFrame([("a", 1)], "k string, n int")
    delta = spark.createDataFrame([("b", 1), ("b", 2)], "k string, n int")
    with pytest.raises(Exception, match="holds this k twice: b"):
        merge_upsert(target, delta, "k").collect()


def test_text_after_the_payload_makes_it_invalid(spark):
    # Made-up payloads that begin with a valid object.
    whole = '{"user_id":"u"}'
    tails = ["", "  \n", " garbage", " {}", ",0", ", null", "]", "] x [", "}", ',"a":1', ",0]"]
    rows = [(f"e{i}", "a", T(2026, 1, 1), whole + tail, "f", T(2026, 1, 2)) for i, tail in enumerate(tails)]
    got = {r.event_id: (r.payload_ok, r.valid) for r in staging.read_raw_page_views(pv(spark, rows)).collect()}
    assert got == {f"e{i}": (i < 2, i < 2) for i in range(len(tails))}


def test_model_entry_points(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/crm_account.parquet")
    prev = spark.read.parquet(f"{sf0001}/account_staged_prev.parquet")
    assert staging.stage_accounts(raw).count() == raw.count()
    assert staging.stage_accounts(raw, prev).count() >= prev.count()


def test_only_events_delivered_twice_are_exchanged(spark):
    # Made-up page views in falling order of their ids; e50 is delivered twice and two rows have no id.
    def row(event, loaded):
        return event, "acc", dt.datetime(2026, 1, 1), '{"user_id": "u"}', "f", dt.datetime(2026, 1, 2, loaded)

    ids = [f"e{i:02}" for i in range(99, -1, -1)]
    raw = spark.createDataFrame([*[row(i, 0) for i in ids], row("e50", 1), row(None, 0), row(None, 1)], RAW_PV)
    found = [(r.event_id, r._loaded_at.hour) for r in staging.stage_page_views_full(raw).collect()]
    assert found == [*[(i, 0) for i in ids if i != "e50"], ("e50", 1)]  # the others stay where they were read


def test_latest_row_of_each_key_with_null_keys(spark):
    rows = [(None, 1), (None, 2), ("a", 1), ("b", 1), ("b", 3), ("b", 3)]
    df = spark.createDataFrame(rows, "k string, n int")
    assert sorted(map(tuple, latest_of_repeated(df, "k", [F.col("n").desc()]).collect()), key=str) == [("a", 1), ("b", 3), (None, 2)]
