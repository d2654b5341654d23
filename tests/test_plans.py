"""Physical plans: JVM-side expressions only, pushed-down scans, no nested-loop joins."""

from pyspark.sql import functions as F

from stagemart.operators.incremental import changed_rows, merge_upsert
from stagemart.plans.context import Staging
from stagemart.plans import staging


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_and_mart_plans_stay_in_the_jvm(spark, sf001):
    s = Staging(spark, sf001)
    for df in (s.accounts, s.opportunities, s.page_views, s.mart):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_incremental_scan_pushes_the_watermark_filter(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/page_view_raw.parquet")
    delta = staging.page_view_winners_after(raw, "2026-05-01 00:00:00")
    text = plan_text(delta)
    pushed = text.split("PushedFilters: ")[1].split("]")[0]
    assert "GreaterThan(_loaded_at" in pushed and "IsNotNull(event_id)" in pushed
    assert text.count("parseJson") == 1


def test_small_delta_is_broadcast_not_shuffled_against_the_staged_table(spark, sf001):
    s = Staging(spark, sf001)
    text = plan_text(s.page_views)
    assert "BroadcastHashJoin" in text


def test_account_scan_reads_only_needed_columns(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_account.parquet")
    text = plan_text(staging.stage_accounts_full(raw))
    assert "arr" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_change_detection_exchanges_the_delta_once_and_only_keys_and_hashes_of_the_target(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = Staging(spark, sf001).src.page_views_prev
        text = plan_text(changed_rows(rows.where("duration_ms > 5"), rows, staging.PAGE_VIEW_KEY, staging.PAGE_VIEW_COMPARED))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("Exchange hashpartitioning") == 2


def test_change_detection_leaves_the_delta_in_place_where_few_rows_are_unchanged(spark, sf001):
    rows = Staging(spark, sf001).src.page_views_prev
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        text = plan_text(changed_rows(rows.withColumn("duration_ms", F.lit(-1).cast("long")), rows, staging.PAGE_VIEW_KEY, staging.PAGE_VIEW_COMPARED))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_upsert_exchanges_keys_to_find_repeated_ones(spark, sf001):
    rows = Staging(spark, sf001).src.page_views_prev
    assert "Window" not in plan_text(merge_upsert(rows, rows, staging.PAGE_VIEW_KEY))
