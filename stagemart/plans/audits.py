"""Audits of the staging runs and of the raw page-view log.

* drift between incremental staging and a full refresh, deletes that never propagate, records a
  strict watermark skips, and what the current run changes;
* the declared key checks on the raw log, quarantine of rejected rows with a reason, per-file
  delivery audit and late-arriving events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.functions.measures import ACCEPTED_STAGES, STAGE_BUCKETS
from stagemart.operators.dedup import latest_per_key
from stagemart.operators.incremental import high_watermark, ntz_literal
from stagemart.operators.quality import check_accepted_values, check_not_null, check_relationships, check_unique
from stagemart.plans import staging
from stagemart.plans.context import Staging
from stagemart.sources.catalog import Catalog
from stagemart.sources.tables import Sources

RAW_COLUMNS = staging.RAW_PAGE_VIEW_COLUMNS


def _differs(left: str, right: str, columns: list[str]) -> Column:
    """True when any column differs between the two aliases, NULL equal to NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def drift(incremental: DataFrame, full: DataFrame, key: str, compared: list[str]) -> DataFrame:
    """Keys whose row is only incremental, only full, or different in ``compared`` columns."""
    i = incremental.select(key, *compared).withColumn("_in_i", F.lit(True)).alias("i")
    f = full.select(key, *compared).withColumn("_in_f", F.lit(True)).alias("f")
    j = i.join(f, F.col(f"i.{key}") == F.col(f"f.{key}"), "full_outer")
    reason = (
        F.when(F.col("f._in_f").isNull(), "incremental_only")
        .when(F.col("i._in_i").isNull(), "full_only")
        .when(_differs("i", "f", compared), "different")
    )
    out = j.select(F.coalesce(F.col(f"i.{key}"), F.col(f"f.{key}")).alias(key), reason.alias("drift"))
    return out.where(F.col("drift").isNotNull())


OPPORTUNITY_DRIFT_COLUMNS = ["account_id", "owner_id", "stage_name", "amount", "close_date", "created_date", "_fivetran_synced"]
PAGE_VIEW_DRIFT_COLUMNS = [c for c in staging.PAGE_VIEW_SCHEMA.fieldNames() if c != "event_id"]


def incremental_drift_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunities that differ between incremental staging and a full refresh of the replica."""
    s = Staging(spark, folder)
    full = staging.stage_opportunities_full(s.src.opportunities_raw)
    return drift(s.opportunities, full, "opportunity_id", OPPORTUNITY_DRIFT_COLUMNS)


def incremental_drift_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views that differ between incremental staging and a full refresh of the raw log."""
    s = Staging(spark, folder)
    full = staging.stage_page_views_full(s.src.page_views_raw)
    return drift(s.page_views, full, "event_id", PAGE_VIEW_DRIFT_COLUMNS)


def deleted_still_staged(staged: DataFrame, replica: DataFrame) -> DataFrame:
    """Staged opportunities the replica marks deleted, leaves with a NULL flag, or no longer holds."""
    flags = replica.select("opportunity_id", F.col("is_deleted"), F.lit(True).alias("_present"))
    j = staged.join(flags, "opportunity_id", "left")
    reason = (
        F.when(F.col("_present").isNull(), "not_in_source")
        .when(F.col("is_deleted").isNull(), "delete_flag_null")
        .when(F.col("is_deleted"), "soft_deleted")
    )
    out = j.select("opportunity_id", reason.alias("reason"), "stage_name", "_fivetran_synced")
    return out.where(F.col("reason").isNotNull())


def deleted_opportunities_still_staged(spark: SparkSession, folder: str) -> DataFrame:
    s = Staging(spark, folder)
    return deleted_still_staged(s.opportunities, s.src.opportunities_raw)


def skipped_records(raw: DataFrame, staged_prev: DataFrame, key: str, table_name: str, live: Column | None = None) -> DataFrame:
    """Replica records stamped at or before the staged watermark that staging does not hold."""
    w = high_watermark(staged_prev, staging.SYNC_STAMP)
    cand = raw.where(F.col(staging.SYNC_STAMP) <= ntz_literal(w))
    if live is not None:
        cand = cand.where(live)
    missing = cand.join(staged_prev.select(key), key, "left_anti")
    return missing.select(
        F.lit(table_name).alias("table_name"),
        F.col(key).alias("record_id"),
        F.col(staging.SYNC_STAMP),
        ntz_literal(w).alias("watermark"),
    )


def skipped_by_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Replica records that a strict watermark will never load although staging lacks them."""
    src = Sources(spark, folder)
    accounts = skipped_records(src.accounts_raw, src.accounts_prev, "account_id", "accounts")
    opportunities = skipped_records(
        src.opportunities_raw, src.opportunities_prev, "opportunity_id", "opportunities", F.col("is_deleted") == F.lit(False)
    )
    return accounts.unionByName(opportunities)


def changes_against(delta: DataFrame, previous: DataFrame, key: str, pairs: dict[str, tuple[str, str, str]]) -> DataFrame:
    """Delta rows whose ``pairs`` columns differ from the previous table (NULL equal to NULL).

    ``pairs`` maps a compared column to its (old name, new name) output columns, in output order.
    """
    d = delta.alias("d")
    p = previous.alias("p")
    j = d.join(p, F.col(f"d.{key}") == F.col(f"p.{key}"), "inner")
    j = j.where(_differs("p", "d", list(pairs)))
    cols = [F.col(f"d.{key}").alias(key)]
    for col, (old, new, _) in pairs.items():
        cols += [F.col(f"p.{col}").alias(old), F.col(f"d.{col}").alias(new)]
    return j.select(*cols)


def stage_changes_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunities whose stage or amount the current incremental run changes."""
    s = Staging(spark, folder)
    run = s.opportunities_run
    out = changes_against(
        run.delta,
        s.src.opportunities_prev,
        "opportunity_id",
        {"stage_name": ("old_stage", "new_stage", ""), "amount": ("old_amount", "new_amount", "")},
    )
    return out.select("opportunity_id", "old_stage", "new_stage", "old_amount", "new_amount")


def account_changes_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose customer tier or industry the current incremental run changes."""
    s = Staging(spark, folder)
    run = s.accounts_run
    out = changes_against(
        run.delta,
        s.src.accounts_prev,
        "account_id",
        {"customer_tier": ("old_tier", "new_tier", ""), "industry": ("old_industry", "new_industry", "")},
    )
    return out.select("account_id", "old_tier", "new_tier", "old_industry", "new_industry")


def accounts_without_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Staged accounts that no staged opportunity names.

    Opportunity account ids are de-duplicated first (a partial aggregation on the map side), so an
    account with a large share of opportunities does not skew the anti-join.
    """
    s = Staging(spark, folder)
    used = s.opportunities.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return s.accounts.join(used, "account_id", "left_anti").select(
        "account_id", "account_name", "customer_tier", "industry", "created_date"
    )


def orphan_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Staged opportunities whose non-NULL account_id names no staged account."""
    s = Staging(spark, folder)
    return check_relationships(s.opportunities, "account_id", s.accounts, "account_id").select(
        "opportunity_id", "account_id", "owner_id", "stage_name", "amount"
    )


def unexpected_stage_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged stage names outside the five accepted stages, with counts."""
    return check_accepted_values(Staging(spark, folder).opportunities, "stage_name", ACCEPTED_STAGES).select(
        "stage_name", F.col("n").cast("bigint")
    )


def unexpected_bucket_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mart stage buckets outside the three accepted buckets, with counts (always empty)."""
    return check_accepted_values(Staging(spark, folder).mart, "pipeline_stage_bucket", STAGE_BUCKETS).select(
        "pipeline_stage_bucket", F.col("n").cast("bigint")
    )


def staging_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged table's watermark and the raw rows stamped strictly after it."""
    src = Sources(spark, folder)
    parts = []
    for name, raw, prev, stamp in (
        ("accounts", src.accounts_raw, src.accounts_prev, staging.SYNC_STAMP),
        ("opportunities", src.opportunities_raw, src.opportunities_prev, staging.SYNC_STAMP),
        ("page_views", src.page_views_raw, src.page_views_prev, staging.LOAD_STAMP),
    ):
        w = high_watermark(prev, stamp)
        parts.append(
            raw.where(F.col(stamp) > ntz_literal(w)).agg(
                F.lit(name).alias("table_name"),
                ntz_literal(w).alias("watermark"),
                F.count(F.lit(1)).cast("bigint").alias("pending_rows"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- raw page-view log ---------------------------------------------------------------------------
def page_view_null_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw page-view rows with no event_id (the raw key's not-null check)."""
    return check_not_null(Sources(spark, folder).page_views_raw.select(*RAW_COLUMNS), "event_id")


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw event_id values occurring more than once, with counts (the raw key's unique check)."""
    return check_unique(Sources(spark, folder).page_views_raw, "event_id").select("event_id", F.col("n").cast("bigint"))


def repeated_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows landed more than once, identical in all six columns, with their copy counts."""
    raw = Sources(spark, folder).page_views_raw.select(*RAW_COLUMNS)
    g = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return g.where(F.col("copies") > 1)


# Quarantine reasons in the order they are tested, with the condition on a typed raw row.
QUARANTINE_REASONS = [
    ("missing_event_id", lambda: F.col("event_id").isNull()),
    ("missing_account_id", lambda: F.col("account_id").isNull()),
    ("missing_event_timestamp", lambda: F.col("event_timestamp").isNull()),
    ("bad_payload", lambda: ~F.col("payload_ok")),
    ("missing_user_id", lambda: F.col("user_id").isNull()),
]


def rejection_reason() -> Column:
    """The first staging rule a typed raw row fails, or NULL for a valid row."""
    expr = None
    for reason, condition in QUARANTINE_REASONS:
        cond = condition()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return F.when(~F.col("valid"), expr)


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows that staging rejects, each with the first reason it fails."""
    typed = staging.typed_page_views(raw)
    rejected = typed.where(~F.col("valid"))
    return rejected.select(
        F.col("event_id"), F.col("account_id"), F.col("event_timestamp"), F.col("payload"),
        F.col("_filename"), F.col("_loaded_at"), rejection_reason().alias("reason"),
    )


def quarantine_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw page views with the first reason each fails, published as a table."""
    return Catalog.of_run(spark, "quarantine").publish("page_views_quarantine", quarantine(Sources(spark, folder).page_views_raw))


def delivery_audit(raw: DataFrame) -> DataFrame:
    """Per delivery file: first load time, rows, rejected rows, in-file repeats, distinct events.

    Identical rows are grouped first (they share validity), so repeats are counted from group sizes
    and each distinct row's payload is parsed once.
    """
    groups = raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    typed = staging.typed_page_views(groups, carry=["_copies"])
    c = F.col("_copies")
    return typed.groupBy("_filename").agg(
        F.min("_loaded_at").alias("loaded_at"),
        F.sum(c).cast("bigint").alias("rows"),
        F.sum(F.when(~F.col("valid"), c).otherwise(0)).cast("bigint").alias("rejected_rows"),
        F.sum(c - 1).cast("bigint").alias("repeated_rows"),
        F.countDistinct("event_id").cast("bigint").alias("distinct_events"),
    )


def delivery_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed, rejected and repeated per raw delivery file."""
    return delivery_audit(Sources(spark, folder).page_views_raw)


LATE_AFTER = "INTERVAL 24 HOURS"


def first_valid_deliveries(raw: DataFrame) -> DataFrame:
    """Per event, its first valid delivery: earliest load, then latest event time, then account."""
    valid = staging.typed_page_views(raw).where(F.col("valid"))
    order = [F.col("_loaded_at").asc(), F.col("event_timestamp").desc(), F.col("account_id").desc()]
    return latest_per_key(valid, "event_id", order)


def late_events(first: DataFrame) -> DataFrame:
    """Events whose first valid delivery landed more than 24 hours after they happened."""
    late = first.where(F.col("_loaded_at") > F.col("event_timestamp") + F.expr(LATE_AFTER))
    return late.select(
        "event_id",
        "account_id",
        "event_timestamp",
        F.col("_loaded_at").alias("first_loaded_at"),
        F.timestamp_diff("SECOND", F.col("event_timestamp"), F.col("_loaded_at")).cast("bigint").alias("lag_seconds"),
    )


def late_arriving_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events first delivered (validly) more than 24 hours after they happened."""
    return late_events(first_valid_deliveries(Sources(spark, folder).page_views_raw))


def changed_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """The page-view delta the next incremental run merges, flagged new or changed."""
    s = Staging(spark, folder)
    run = s.page_views_run
    keys = run.delta.select("event_id")
    existing = s.src.page_views_prev.select("event_id").join(keys, "event_id", "left_semi")
    existing = existing.withColumn("_seen", F.lit(True))
    j = run.delta.join(existing, "event_id", "left")
    change = F.when(F.col("_seen"), F.lit("changed")).otherwise(F.lit("new")).alias("change")
    return j.select(*staging.PAGE_VIEW_SCHEMA.fieldNames(), change)


def stage_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How opportunities move between stages in the current incremental run, for funnel review.

    One row per (old_stage, new_stage) pair among opportunities that the run's delta changes in
    stage (NULL equal to NULL): how many moved, and their amounts before and after.
    """
    changes = stage_changes_since_last_run(spark, folder)
    moved = changes.where(~F.col("old_stage").eqNullSafe(F.col("new_stage")))
    return moved.groupBy("old_stage", "new_stage").agg(
        F.count(F.lit(1)).cast("bigint").alias("opportunities"),
        F.coalesce(F.sum("old_amount"), F.lit(0)).cast("decimal(38,2)").alias("old_amount"),
        F.coalesce(F.sum("new_amount"), F.lit(0)).cast("decimal(38,2)").alias("new_amount"),
    )
