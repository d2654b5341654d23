"""The forecast over time: stored snapshots of each run, and what they say about it.

Runs that stopped and were repeated left some opportunities twice; the row written last counts. Run dates are few
(one a day at most), so they may be listed on the driver; opportunities never are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagemart.functions.measures import stage_bucket, stage_weight, weighted_amount
from stagemart.operators.dedup import latest_per_key
from stagemart.operators.governance import tag_columns
from stagemart.plans.context import Staging
from stagemart.plans.mart import MART_CLASSIFICATION, OPPORTUNITY_CLASSIFICATION, pipeline_mart, tags_of
from stagemart.sources.catalog import Catalog

RUN_DATE = "2026-07-01"
HISTORY_TABLE = "pipeline_history"
VERSIONS_TABLE = "opportunity_versions"
WON, LOST = "CLOSED WON", "CLOSED LOST"


def valid_snapshots(history: DataFrame) -> DataFrame:
    """One row for each opportunity and run date: the one written last."""
    return latest_per_key(history, ["run_date", "opportunity_id"], [F.col("snapshot_id").desc()])


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


# -- the stored history of the mart ------------------------------------------------------------------
def store_snapshot(catalog: Catalog, snapshot: DataFrame, env: str | None = "prod") -> DataFrame:
    """Add ``snapshot(run_date, ...)`` to the published history; its run dates replace what was stored for them."""
    snapshot = tag_columns(snapshot, tags_of(MART_CLASSIFICATION), env)
    dates = [str(r[0]) for r in snapshot.select("run_date").distinct().collect()]
    replaced = dates if catalog.exists(HISTORY_TABLE) else None
    return catalog.publish(HISTORY_TABLE, snapshot, by="run_date", replaced=replaced).select(snapshot.columns)


def pipeline_snapshot_history(spark: SparkSession, folder: str, run_date: str = RUN_DATE, env: str | None = "prod") -> DataFrame:
    """The mart of every run so far: stored runs valued by today's rules, and the current mart under ``run_date``."""
    s, catalog = Staging(spark, folder), Catalog.of_run(spark, "history")
    store_snapshot(catalog, pipeline_mart(valid_snapshots(s.src.opportunity_history), s.accounts, "run_date"), env)
    return store_snapshot(catalog, s.mart.select(F.to_date(F.lit(run_date)).alias("run_date"), "*"), env)


# -- what moved between runs -------------------------------------------------------------------------
def forecast_bridge(history: DataFrame) -> DataFrame:
    """Why the open weighted forecast changed from each run of ``history`` to the next, one cause per opportunity.

    Every row is sent once as the earlier and once as the later side of a pair of runs, so one grouping sees
    both sides, and opportunities missing on one side need no outer join.
    """
    runs = sorted(r[0] for r in history.select("run_date").distinct().collect())
    pairs = [(a, b) for a, b in zip(runs, runs[1:])]
    sides = [(a, a, b, True) for a, b in pairs] + [(b, a, b, False) for a, b in pairs]
    sides = history.sparkSession.createDataFrame(sides, "run_date date, from_run date, to_run date, earlier boolean")
    is_open = F.col("pipeline_stage_bucket") != "Closed"
    value = F.when(is_open, F.coalesce("weighted_amount", F.lit(0))).otherwise(0).cast("decimal(18,2)")
    state = F.struct(is_open.alias("open"), value.alias("value"), F.col("stage_name").alias("stage"))
    seen = history.select("run_date", "opportunity_id", state.alias("state")).join(F.broadcast(sides), "run_date")
    both = seen.groupBy("from_run", "to_run", "opportunity_id").agg(
        F.max(F.when(F.col("earlier"), F.col("state"))).alias("a"), F.max(F.when(~F.col("earlier"), F.col("state"))).alias("b")
    )
    both = both.where("coalesce(a.open, false) or coalesce(b.open, false)")
    reason = (
        F.when(F.col("a").isNull(), "new")
        .when(F.col("b").isNull(), "gone")
        .when(F.col("b.stage") == WON, "won")
        .when(F.col("b.stage") == LOST, "lost")
        .when(~F.col("a.open"), "reopened")
        .when(F.col("b.value") > F.col("a.value"), "raised")
        .when(F.col("b.value") < F.col("a.value"), "lowered")
        .otherwise("unchanged")
    )
    change = F.coalesce("b.value", F.lit(0)) - F.coalesce("a.value", F.lit(0))
    return both.groupBy("from_run", "to_run", reason.alias("reason")).agg(F.count("*").alias("opportunities"), _total(change).alias("change"))


def open_forecast_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """How the open weighted forecast moved from each stored run to the next, by cause."""
    return forecast_bridge(pipeline_snapshot_history(spark, folder))


# -- forecasts against outcomes ----------------------------------------------------------------------
def won_after(won: DataFrame, runs: list[dt.date]) -> DataFrame:
    """``run_date, owner_id, won_amount``: what each owner won after each of ``runs``, where there is anything.

    A win counts for every run before its close date. So wins are summed up to the last such run, and a running
    total from the latest run back gives the rest, without comparing wins with runs.
    """
    dates = F.array(*map(F.lit, runs)).cast("array<date>")
    last = F.array_max(F.filter(dates, lambda r: r < F.col("close_date")))
    sums = won.withColumn("run_date", last).where("run_date is not null").groupBy("owner_id", "run_date").agg(_total("amount").alias("amount"))
    latest = sums.groupBy("owner_id").agg(F.max("run_date").alias("latest"))
    grid = latest.select("owner_id", F.explode(F.filter(dates, lambda r: r <= F.col("latest"))).alias("run_date"))
    backwards = Window.partitionBy("owner_id").orderBy(F.col("run_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    so_far = F.coalesce(F.sum("amount").over(backwards), F.lit(0)).cast("decimal(38,2)")
    return grid.join(sums, ["owner_id", "run_date"], "left").select("run_date", "owner_id", so_far.alias("won_amount"))


def forecast_accuracy(history: DataFrame, mart: DataFrame) -> DataFrame:
    """Each owner's weighted forecast at every run of ``history`` beside what ``mart`` shows as won since."""
    runs = sorted(r[0] for r in history.select("run_date").distinct().collect())
    won = mart.where(F.col("stage_name") == WON).select("opportunity_id", "owner_id", "amount", "close_date")
    still_open = valid_snapshots(history).where(stage_bucket("stage_name") != "Closed")
    still_open = still_open.select("run_date", "owner_id", "opportunity_id", weighted_amount("amount", "stage_name").alias("weighted"))
    outcome = still_open.join(won.select("opportunity_id", F.col("amount").alias("realised")), "opportunity_id", "left")
    forecast = outcome.groupBy("run_date", "owner_id").agg(_total("weighted").alias("forecast_amount"), _total("realised").alias("realised_amount"))
    joined = forecast.join(won_after(won, runs), ["run_date", "owner_id"], "full")
    amounts = {c: F.coalesce(c, F.lit(0)).cast("decimal(38,2)") for c in ("forecast_amount", "realised_amount", "won_amount")}
    attainment = F.when(F.col("forecast_amount") != 0, F.col("won_amount").cast("double") / F.col("forecast_amount").cast("double"))
    return joined.withColumns(amounts).select("run_date", "owner_id", *amounts, attainment.alias("attainment"))


def owner_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Whose forecasts hold: weighted forecast at each earlier run against amounts won since, by owner."""
    s = Staging(spark, folder)
    return forecast_accuracy(s.src.opportunity_history, s.mart)


def weight_calibration(history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """For the opportunities open in each stage at each run, how many were won or lost since, beside the stage's weight."""
    still_open = valid_snapshots(history).where(F.coalesce(~F.col("stage_name").isin(WON, LOST), F.lit(True)))
    now = opportunities.select("opportunity_id", F.col("stage_name").alias("now"), F.lit(True).alias("stays"))
    joined = still_open.select("run_date", "stage_name", "opportunity_id", "amount").join(now, "opportunity_id", "left")
    won, lost = F.col("now") == WON, F.col("now") == LOST
    counts = joined.groupBy("run_date", "stage_name").agg(
        F.count("*").alias("opportunities"), F.count_if(won).alias("won"), F.count_if(lost).alias("lost"),
        F.count_if(F.col("stays").isNull()).alias("gone"),
        _total(F.when(won, F.col("amount"))).alias("won_amount"), _total(F.when(lost, F.col("amount"))).alias("lost_amount"),
    )
    win_rate = F.when(F.col("won") + F.col("lost") > 0, F.col("won") / (F.col("won") + F.col("lost")))
    return counts.select(
        "run_date", "stage_name", stage_weight("stage_name").alias("weight"), "opportunities", "won", "lost", "gone",
        "won_amount", "lost_amount", win_rate.alias("win_rate"),
    )


def stage_weight_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast's fixed stage weights beside the win rates that followed."""
    s = Staging(spark, folder)
    return weight_calibration(s.src.opportunity_history, s.opportunities)


# -- versions of each opportunity --------------------------------------------------------------------
VERSIONED = ["account_id", "owner_id", "stage_name", "amount", "close_date"]


def versions_of(snapshots: DataFrame) -> DataFrame:
    """The versions that ``snapshots(run_date, opportunity_id, ...)`` show: stretches of neighbouring runs with equal values."""
    runs = sorted(r[0] for r in snapshots.select("run_date").distinct().collect())
    dates = F.array(*map(F.lit, runs)).cast("array<date>")
    by_run = Window.partitionBy("opportunity_id").orderBy("run_date")
    values = F.struct(*VERSIONED)
    rows = snapshots.select("opportunity_id", "run_date", F.array_position(dates, F.col("run_date")).alias("run"), values.alias("v"))
    begins = ~(F.lag("run").over(by_run).eqNullSafe(F.col("run") - 1) & F.lag("v").over(by_run).eqNullSafe(F.col("v")))
    numbered = rows.withColumn("begins", begins).withColumn("version", F.sum(F.col("begins").cast("int")).over(by_run))
    grouped = numbered.groupBy("opportunity_id", "version").agg(
        F.min("run_date").alias("valid_from"), F.max("run").alias("last"), F.min_by("v", "run").alias("v")
    )
    ends = F.try_element_at(dates, (F.col("last") + 1).cast("int"))
    return grouped.select("opportunity_id", "valid_from", ends.alias("valid_to"), *[F.col(f"v.{c}").alias(c) for c in VERSIONED])


def extend_versions(versions: DataFrame, current: DataFrame, run_date: str) -> DataFrame:
    """``versions`` after the run of ``run_date``, later than all runs before, found ``current``.

    Running the same date again first takes back what its last run changed, so the result is the same.
    """
    today = F.to_date(F.lit(run_date))
    before = versions.where(F.col("valid_from") < today)
    before = before.withColumn("valid_to", F.when(F.col("valid_to") < today, F.col("valid_to")))
    now = current.select("opportunity_id", F.struct(*VERSIONED).alias("now"))
    past, present = before.where("valid_to is not null"), before.where("valid_to is null")
    met = present.join(now, "opportunity_id", "full").withColumn("same", F.struct(*VERSIONED).eqNullSafe(F.col("now")) & F.col("valid_from").isNotNull())
    columns = ["opportunity_id", "valid_from", "valid_to", *VERSIONED]
    kept = met.where("valid_from is not null").withColumn("valid_to", F.when(~F.col("same"), today)).select(columns)
    new = met.where("now is not null and not same")
    new = new.select("opportunity_id", today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), *[F.col(f"now.{c}").alias(c) for c in VERSIONED])
    return past.select(columns).unionByName(kept).unionByName(new)


def opportunity_versions(spark: SparkSession, folder: str, run_date: str = RUN_DATE, env: str | None = "prod") -> DataFrame:
    """What each opportunity looked like, from which run until which: the stored runs, extended by the current one."""
    s, catalog = Staging(spark, folder), Catalog.of_run(spark, "versions")
    tags = tags_of(OPPORTUNITY_CLASSIFICATION)
    earlier = valid_snapshots(s.src.opportunity_history).where(F.col("run_date") < F.lit(run_date).cast("date"))
    stored = catalog.publish(VERSIONS_TABLE, tag_columns(versions_of(earlier), tags, env))
    return catalog.publish(VERSIONS_TABLE, tag_columns(extend_versions(stored, s.opportunities, run_date), tags, env))
