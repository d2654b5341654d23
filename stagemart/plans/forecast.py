"""Reports over the forecast mart: bucket, owner, month, segment and account summaries, win rates,
days-to-close percentiles, top accounts, bookings per quarter and forecast movement.

All of them are grouped aggregations that Spark combines on the map side before shuffling on the
group keys, so a hot owner or account adds one partial row per partition, not its raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagemart.plans.context import Staging

TOTAL = "decimal(38,2)"


def is_open() -> Column:
    """Rows whose bucket is not Closed."""
    return F.col("pipeline_stage_bucket") != "Closed"


def is_won() -> Column:
    return F.col("stage_name") == "CLOSED WON"


def is_lost() -> Column:
    return F.col("stage_name") == "CLOSED LOST"


def exact_sum(col: Column | str, when: Column | None = None) -> Column:
    """Exact decimal sum ignoring NULLs; 0 when there is nothing to add."""
    c = F.col(col) if isinstance(col, str) else col
    if when is not None:
        c = F.when(when, c)
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, 1)).cast("bigint")


def rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


# -- DataFrame-level reports ---------------------------------------------------------------------
def summarise_by_bucket(mart: DataFrame) -> DataFrame:
    return mart.groupBy("pipeline_stage_bucket").agg(
        rows().alias("opportunities"),
        exact_sum("amount").alias("amount"),
        exact_sum("weighted_amount").alias("weighted_amount"),
    )


def summarise_by_owner(mart: DataFrame) -> DataFrame:
    return mart.groupBy("owner_id").agg(
        count_where(is_open()).alias("open_opportunities"),
        exact_sum("amount", is_open()).alias("open_amount"),
        exact_sum("weighted_amount", is_open()).alias("open_weighted"),
        exact_sum("amount", is_won()).alias("won_amount"),
        exact_sum("amount", is_lost()).alias("lost_amount"),
    )


def open_forecast_by(mart: DataFrame, *keys: Column | str) -> DataFrame:
    return mart.where(is_open()).groupBy(*keys).agg(
        rows().alias("opportunities"),
        exact_sum("amount").alias("amount"),
        exact_sum("weighted_amount").alias("weighted_amount"),
    )


def summarise_by_close_month(mart: DataFrame) -> DataFrame:
    return open_forecast_by(mart, F.trunc("close_date", "month").alias("close_month"))


def summarise_by_industry_tier(mart: DataFrame) -> DataFrame:
    return open_forecast_by(mart, "industry", "customer_tier")


def win_rates(mart: DataFrame, *keys: str, with_amount: bool = False) -> DataFrame:
    aggs = [count_where(is_won()).alias("won"), count_where(is_lost()).alias("lost")]
    if with_amount:
        aggs.append(exact_sum("amount", is_won()).alias("won_amount"))
    out = mart.where(is_won() | is_lost()).groupBy(*keys).agg(*aggs)
    rate = (F.col("won") / (F.col("won") + F.col("lost"))).cast("double").alias("win_rate")
    tail = ["won_amount"] if with_amount else []
    return out.select(*keys, "won", "lost", rate, *tail)


def summarise_accounts(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.max("account_name").alias("account_name"),
        rows().alias("opportunities"),
        exact_sum("weighted_amount", is_open()).alias("open_weighted"),
        exact_sum("amount", is_won()).alias("won_amount"),
        exact_sum("amount", is_lost()).alias("lost_amount"),
        F.max("close_date").alias("last_close_date"),
    )


def nearest_rank_percentiles(df: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group from a histogram of the (integer) values.

    For percent p the result is the smallest value v with at least ceil(p * n / 100) values <= v.
    The data is first reduced to (group, value, count), whose size is the number of distinct values,
    so a group holding most of the rows costs no more than any other.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(
        group, value, F.sum("_c").over(w).alias("_cum"), F.sum("_c").over(Window.partitionBy(group)).alias("_n")
    )
    aggs = [F.first("_n").cast("bigint").alias("n")]
    for name, p in percents.items():
        need = F.floor((F.col("_n") * p + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col(value))).cast("bigint").alias(name))
    aggs += [F.min(value).cast("bigint").alias("min_days"), F.max(value).cast("bigint").alias("max_days")]
    return cum.groupBy(group).agg(*aggs)


def days_to_close_percentiles_of(mart: DataFrame) -> DataFrame:
    return nearest_rank_percentiles(mart, "pipeline_stage_bucket", "days_to_close", {"p50": 50, "p90": 90})


def top_open_accounts(mart: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the largest open weighted forecast, ties by account_id ascending.

    ``orderBy`` + ``limit`` keeps a top-k per partition and merges them, so only k rows per
    partition travel; the rank is then numbered over those k rows.
    """
    per_account = mart.where(F.col("account_id").isNotNull() & is_open()).groupBy("account_id").agg(
        F.max("account_name").alias("account_name"),
        exact_sum("weighted_amount").alias("open_weighted"),
        rows().alias("open_opportunities"),
    )
    top = per_account.orderBy(F.col("open_weighted").desc(), F.col("account_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("open_weighted").desc(), F.col("account_id").asc()))
    )
    return ranked.select(F.col("rank").cast("bigint"), "account_id", "account_name", "open_weighted", "open_opportunities")


def won_by_quarter(mart: DataFrame) -> DataFrame:
    won = mart.where(is_won() & F.col("close_date").isNotNull())
    return won.groupBy(
        F.year("close_date").cast("bigint").alias("close_year"),
        F.quarter("close_date").cast("bigint").alias("close_quarter"),
    ).agg(rows().alias("won_opportunities"), exact_sum("amount").alias("won_amount"))


def negative_days(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("days_to_close") < 0).select(
        "opportunity_id", "owner_id", "stage_name", "created_date", "close_date", "days_to_close"
    )


def past_due_open(mart: DataFrame, as_of: dt.date) -> DataFrame:
    as_of_col = F.lit(as_of.isoformat()).cast("date")
    due = mart.where(is_open() & (F.col("close_date") < as_of_col))
    return due.select(
        "opportunity_id",
        "owner_id",
        "account_name",
        "stage_name",
        "close_date",
        F.datediff(as_of_col, F.col("close_date")).cast("bigint").alias("days_overdue"),
        "weighted_amount",
    )


def forecast_movement(old_mart: DataFrame, new_mart: DataFrame) -> DataFrame:
    """Per bucket, count and weighted sum before and after a run, and the change."""

    def side(m: DataFrame, tag: str) -> DataFrame:
        return m.groupBy("pipeline_stage_bucket").agg(
            rows().alias(f"{tag}_opportunities"), exact_sum("weighted_amount").alias(f"{tag}_weighted")
        )

    j = side(old_mart, "old").join(side(new_mart, "new"), "pipeline_stage_bucket", "full_outer")
    zero = F.lit(0)
    return j.select(
        "pipeline_stage_bucket",
        F.coalesce("old_opportunities", zero).cast("bigint").alias("old_opportunities"),
        F.coalesce("new_opportunities", zero).cast("bigint").alias("new_opportunities"),
        F.coalesce("old_weighted", zero).cast(TOTAL).alias("old_weighted"),
        F.coalesce("new_weighted", zero).cast(TOTAL).alias("new_weighted"),
        (F.coalesce("new_weighted", zero) - F.coalesce("old_weighted", zero)).cast(TOTAL).alias("change"),
    )


# -- jobs over an input folder -----------------------------------------------------------------
def forecast_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunity count, amount and weighted amount per stage bucket."""
    return summarise_by_bucket(Staging(spark, folder).mart)


def forecast_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Open forecast, won and lost amounts per owner."""
    return summarise_by_owner(Staging(spark, folder).mart)


def forecast_by_close_month(spark: SparkSession, folder: str) -> DataFrame:
    """Open forecast per expected close month."""
    return summarise_by_close_month(Staging(spark, folder).mart)


def forecast_by_industry_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Open forecast per account industry and customer tier."""
    return summarise_by_industry_tier(Staging(spark, folder).mart)


def win_rate_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate over each owner's closed opportunities."""
    return win_rates(Staging(spark, folder).mart, "owner_id")


def win_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Win rate and won amount per industry and customer tier."""
    return win_rates(Staging(spark, folder).mart, "industry", "customer_tier", with_amount=True)


def account_forecast_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: opportunities, open forecast, won and lost amounts, latest expected close."""
    return summarise_accounts(Staging(spark, folder).mart)


def days_to_close_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of days to close per stage bucket."""
    return days_to_close_percentiles_of(Staging(spark, folder).mart)


def top_accounts_by_open_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty accounts with the largest open weighted forecast."""
    return top_open_accounts(Staging(spark, folder).mart, 20)


def won_amount_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Closed-won bookings per calendar quarter of the close date."""
    return won_by_quarter(Staging(spark, folder).mart)


def negative_days_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Opportunities that close before they were created."""
    return negative_days(Staging(spark, folder).mart)


def past_due_open_opportunities(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Open opportunities whose expected close date is before ``as_of``."""
    return past_due_open(Staging(spark, folder).mart, as_of)


def forecast_movement_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted forecast per bucket before and after the current incremental run."""
    s = Staging(spark, folder)
    return forecast_movement(s.previous_mart, s.mart)
