"""The three staging models: accounts, opportunities and page views.

Each model has a full-refresh form (rebuild from every raw row) and an incremental form (load raw
rows stamped after the staged watermark and upsert them by key into the previous staged table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagemart.functions.payload import parse_payload, payload_columns, payload_is_object, whole_payload
from stagemart.functions.text import clean_string
from stagemart.operators.cleaning import (
    carry_lineage,
    drop_restricted,
    drop_soft_deleted,
    require_fields,
    typed_projection,
)
from stagemart.operators.dedup import latest_of_repeated
from stagemart.operators.incremental import (
    IncrementalResult,
    changed_rows,
    high_watermark,
    incremental_filter,
    materialise,
    merge_upsert,
    advance,
)

S, TS, D = T.StringType(), T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCOUNT_SCHEMA = _schema(
    ("account_id", S), ("account_name", S), ("industry", S), ("billing_state", S),
    ("customer_tier", S), ("created_date", TS), ("_fivetran_synced", TS),
)
OPPORTUNITY_SCHEMA = _schema(
    ("opportunity_id", S), ("account_id", S), ("owner_id", S), ("stage_name", S), ("amount", MONEY),
    ("close_date", D), ("created_date", TS), ("last_modified_date", TS), ("_fivetran_synced", TS),
)
PAGE_VIEW_SCHEMA = _schema(
    ("event_id", S), ("account_id", S), ("user_id", S), ("event_timestamp", TS), ("page_name", S),
    ("session_id", S), ("module", S), ("browser", S), ("duration_ms", T.LongType()),
    ("_source_file", S), ("_loaded_at", TS),
)
RAW_PAGE_VIEW_COLUMNS = ["event_id", "account_id", "event_timestamp", "payload", "_filename", "_loaded_at"]

ACCOUNT_KEY, OPPORTUNITY_KEY, PAGE_VIEW_KEY = "account_id", "opportunity_id", "event_id"
SYNC_STAMP, LOAD_STAMP = "_fivetran_synced", "_loaded_at"
LOAD_DATE = "load_date"  # partition column of a raw log that is stored by load date

# Business fields compared to decide whether a re-delivered page view changed; lineage is ignored.
PAGE_VIEW_COMPARED = [
    "account_id", "user_id", "event_timestamp", "page_name", "session_id", "module", "browser", "duration_ms",
]
# Restricted replica columns that never enter staging.
RESTRICTED_ACCOUNT_COLUMNS = ["arr"]


# --------------------------------------------------------------------------------------------
# Accounts
# --------------------------------------------------------------------------------------------
def project_accounts(raw: DataFrame) -> DataFrame:
    """Cast and normalise replica accounts; the restricted ``arr`` is never selected."""
    return typed_projection(
        drop_restricted(raw, RESTRICTED_ACCOUNT_COLUMNS),
        [
            ("account_id", S, "account_id"),
            ("account_name", S, "account_name"),
            (clean_string("industry"), S, "industry"),
            ("billing_state", S, "billing_state"),
            (clean_string("customer_tier"), S, "customer_tier"),
            ("created_date", TS, "created_date"),
            ("_fivetran_synced", TS, "_fivetran_synced"),
        ],
    )


def stage_accounts_full(raw: DataFrame) -> DataFrame:
    """Staged accounts rebuilt from every replica row (no watermark, no deduplication)."""
    return project_accounts(raw)


def account_delta(raw: DataFrame, watermark: str) -> DataFrame:
    """Replica accounts synced strictly after ``watermark``, projected for staging."""
    return project_accounts(incremental_filter(raw, SYNC_STAMP, watermark))


def stage_accounts_incremental(raw: DataFrame, previous: DataFrame, watermark: str | None = None) -> IncrementalResult:
    """Upsert accounts synced after the staged watermark into the previous staged table."""
    w = high_watermark(previous, SYNC_STAMP) if watermark is None else watermark
    delta, n, top = materialise(account_delta(raw, w), SYNC_STAMP)
    table = merge_upsert(previous, delta, ACCOUNT_KEY)
    return IncrementalResult(table, delta, n, w, advance(w, top))


# --------------------------------------------------------------------------------------------
# Opportunities
# --------------------------------------------------------------------------------------------
def project_opportunities(raw: DataFrame) -> DataFrame:
    """Live replica opportunities, cast, with normalised stage names."""
    return typed_projection(
        drop_soft_deleted(raw),
        [
            ("opportunity_id", S, "opportunity_id"),
            ("account_id", S, "account_id"),
            ("owner_id", S, "owner_id"),
            (clean_string("stage_name"), S, "stage_name"),
            ("amount", MONEY, "amount"),
            ("close_date", D, "close_date"),
            ("created_date", TS, "created_date"),
            ("last_modified_date", TS, "last_modified_date"),
            ("_fivetran_synced", TS, "_fivetran_synced"),
        ],
    )


def stage_opportunities_full(raw: DataFrame) -> DataFrame:
    return project_opportunities(raw)


def opportunity_delta(raw: DataFrame, watermark: str) -> DataFrame:
    return project_opportunities(incremental_filter(raw, SYNC_STAMP, watermark))


def stage_opportunities_incremental(raw: DataFrame, previous: DataFrame, watermark: str | None = None) -> IncrementalResult:
    """Upsert live opportunities synced after the watermark; deletes are never propagated.

    Columns new to the model (``last_modified_date``) are appended to the previous table, whose
    untouched rows hold NULL there.
    """
    w = high_watermark(previous, SYNC_STAMP) if watermark is None else watermark
    delta, n, top = materialise(opportunity_delta(raw, w), SYNC_STAMP)
    table = merge_upsert(previous, delta, OPPORTUNITY_KEY)
    return IncrementalResult(table, delta, n, w, advance(w, top))


# --------------------------------------------------------------------------------------------
# Page views
# --------------------------------------------------------------------------------------------
def typed_page_views(raw: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One typed row per raw row: payload fields extracted, ``payload_ok`` and ``valid`` flags.

    The payload is parsed once into a VARIANT column that all field reads share. Columns named in
    ``carry`` are passed through at the end.
    """
    carry = list(carry or [])
    parsed = raw.select(*RAW_PAGE_VIEW_COLUMNS, *carry, parse_payload("payload").alias("_v"))
    parsed = parsed.withColumn("_v", whole_payload("payload", F.col("_v")))
    v = F.col("_v")
    fields = payload_columns(v)
    valid = (
        F.col("event_id").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("event_timestamp").isNotNull()
        & fields["user_id"].isNotNull()
    )
    return parsed.select(
        F.col("event_id").cast(S).alias("event_id"),
        F.col("account_id").cast(S).alias("account_id"),
        F.col("event_timestamp").cast(TS).alias("event_timestamp"),
        *[c.alias(name) for name, c in fields.items()],
        payload_is_object("payload", v).alias("payload_ok"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.col("_filename"),
        F.col("_loaded_at").cast(TS).alias("_loaded_at"),
        F.col("payload"),
        *carry,
    )


def read_raw_page_views(raw: DataFrame) -> DataFrame:
    """The raw log with its payload schema applied, one row per raw row, with validity flags."""
    return typed_page_views(raw).drop("payload")


# Winner among valid rows of one event: latest event time, then latest load, file, payload text.
WINNER_ORDER = ["event_timestamp", "_loaded_at", "_filename", "payload", "account_id"]


def winning_page_views(typed: DataFrame) -> DataFrame:
    """One winner per event_id among its valid rows, as staged columns plus the winning payload text.

    Rows missing a plain key column are dropped at the scan. The payload-based part of validity
    (user_id) is not filtered before the top-1: valid rows sort first and an invalid winner is
    dropped afterwards, which keeps the same winners while parsing each payload only once.
    Few events are delivered twice, so most rows are not exchanged.
    """
    keyed = require_fields(typed, ["event_id", "account_id", "event_timestamp"])
    order = [F.col("valid").desc()] + [F.col(c).desc() for c in WINNER_ORDER]
    best = latest_of_repeated(keyed, PAGE_VIEW_KEY, order).where(F.col("valid"))
    return carry_lineage(best).select(*PAGE_VIEW_SCHEMA.fieldNames(), "payload")


def stage_page_views_full(raw: DataFrame) -> DataFrame:
    """Staged page views rebuilt from the whole raw log."""
    return winning_page_views(typed_page_views(raw)).drop("payload")


def page_view_winners_after(raw: DataFrame, watermark: str, partition_column: str | None = None) -> DataFrame:
    """Winners among valid raw rows loaded strictly after ``watermark``.

    A log stored by load date is read from the watermark's date on.
    """
    if partition_column is None and LOAD_DATE in raw.columns:
        partition_column = LOAD_DATE
    fresh = incremental_filter(raw, LOAD_STAMP, watermark, partition_column)
    return winning_page_views(typed_page_views(fresh)).drop("payload")


def page_view_delta(
    raw: DataFrame, previous: DataFrame | None, watermark: str, partition_column: str | None = None
) -> tuple[DataFrame, int, str | None]:
    """The rows an incremental run merges: new events and events whose business fields changed.

    The in-load winners are written first, so that Spark can broadcast them to the (large) previous
    table when they are small; the result is written as well.
    """
    winners, n, top = materialise(page_view_winners_after(raw, watermark, partition_column), LOAD_STAMP)
    if previous is None:
        return winners, n, top
    return materialise(changed_rows(winners, previous, PAGE_VIEW_KEY, PAGE_VIEW_COMPARED), LOAD_STAMP)


def stage_page_views_incremental(
    raw: DataFrame, previous: DataFrame, watermark: str | None = None, partition_column: str | None = None
) -> IncrementalResult:
    """Load page views after the staged watermark, skip unchanged events, upsert by event_id.

    An older version of an event in a later load replaces the stored one (the latest load wins across
    runs); events absent from the raw log stay.
    """
    w = high_watermark(previous, LOAD_STAMP) if watermark is None else watermark
    delta, n, top = page_view_delta(raw, previous, w, partition_column)
    table = merge_upsert(previous, delta, PAGE_VIEW_KEY)
    return IncrementalResult(table, delta, n, w, advance(w, top))


# --------------------------------------------------------------------------------------------
# Model entry points: a first run (no target) is a full build, otherwise an incremental merge.
# --------------------------------------------------------------------------------------------
def stage_accounts(raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return stage_accounts_full(raw) if target is None else stage_accounts_incremental(raw, target).table


def stage_opportunities(raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return stage_opportunities_full(raw) if target is None else stage_opportunities_incremental(raw, target).table


def stage_page_views(raw: DataFrame, target: DataFrame | None = None) -> DataFrame:
    return stage_page_views_full(raw) if target is None else stage_page_views_incremental(raw, target).table
