"""One account profile that two runs keep up to date, each in its own columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.operators.incremental import IncrementalResult, merge_upsert
from stagemart.plans.context import Staging
from stagemart.plans.mart import ACCOUNT_CONTEXT
from stagemart.sources.catalog import Catalog

PROFILE_TABLE = "account_profile"
KEY = "account_id"
PROFILE_COLUMNS = [KEY, "account_name", "industry", "billing_state", "customer_tier", "views", "last_event"]


def engagement(views: DataFrame) -> DataFrame:
    """``account_id, views, last_event`` of staged page views."""
    return views.groupBy(KEY).agg(F.count("*").alias("views"), F.max("event_timestamp").alias("last_event"))


def changed_engagement(run: IncrementalResult, previous: DataFrame) -> DataFrame:
    """Engagement of the accounts whose page views a run changed; an account that lost all of its views has 0."""
    replaced = previous.select("event_id", KEY).join(run.delta.select("event_id"), "event_id", "left_semi")
    accounts = run.delta.select(KEY).union(replaced.select(KEY)).distinct()
    now = engagement(run.table.select(KEY, "event_timestamp").join(accounts, KEY, "left_semi"))
    return accounts.join(now, KEY, "left").select(KEY, F.coalesce("views", F.lit(0)).alias("views"), "last_event")


def merge_into_profile(catalog: Catalog, delta: DataFrame) -> DataFrame:
    """Merge ``delta`` into the published profile by account. Columns that it lacks keep their stored values."""
    merged = merge_upsert(catalog.read(PROFILE_TABLE), delta, KEY)
    return catalog.publish(PROFILE_TABLE, merged.select(PROFILE_COLUMNS))


def merge_account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of the run before, after the CRM run and the page-view run have each merged what they changed."""
    s, catalog = Staging(spark, folder), Catalog.of_run(spark, "profile")
    stored = s.src.accounts_prev.select(KEY, *ACCOUNT_CONTEXT).join(engagement(s.src.page_views_prev), KEY, "full")
    catalog.publish(PROFILE_TABLE, stored.select(PROFILE_COLUMNS))
    merge_into_profile(catalog, s.accounts_run.delta.select(KEY, *ACCOUNT_CONTEXT))
    return merge_into_profile(catalog, changed_engagement(s.page_views_run, s.src.page_views_prev))
