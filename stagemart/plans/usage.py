"""Product usage before deals close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagemart.plans.context import Staging

DAYS = 30


def usage_in_window(views: DataFrame, asked: DataFrame, days: int = DAYS) -> DataFrame:
    """``account_id, day, views, users, active_days`` over the ``days`` days before each ``asked(account_id, day)``.

    A day's views enter the window of the next day and leave it ``days`` days later, so running totals of what
    enters and leaves give every window at once. A user who was active before within ``days`` days is still in the
    window and only stays longer, which makes distinct users add up exactly. Views never meet deals: work grows with
    the active days of users, however many deals an account has.
    """
    daily = views.groupBy("account_id", "user_id", F.to_date("event_timestamp").alias("on")).agg(F.count("*").alias("views"))
    per_user = Window.partitionBy("account_id", "user_id").orderBy("on")
    daily = daily.withColumn("until", F.date_add(F.lag("on").over(per_user), days + 1))
    enters, leaves = F.date_add("on", 1), F.date_add("on", days + 1)
    change = lambda day, views, users: F.struct(day.alias("day"), views.cast("long").alias("views"), F.lit(users).alias("users"))
    moves = F.array(
        change(enters, F.col("views"), 0), change(leaves, -F.col("views"), -1), change(F.greatest(enters, F.col("until")), F.lit(0), 1)
    )
    users = daily.select("account_id", F.explode(moves).alias("m")).groupBy("account_id", "m.day").agg(
        F.sum("m.views").alias("views"), F.sum("m.users").alias("users")
    )
    active = daily.select("account_id", "on").distinct()
    active = active.select("account_id", F.explode(F.array(F.struct(enters.alias("day"), F.lit(1).alias("n")), F.struct(leaves.alias("day"), F.lit(-1).alias("n")))).alias("m"))
    active = active.select("account_id", "m.day", F.col("m.n").alias("active_days"))
    moves = users.unionByName(active, allowMissingColumns=True)
    moves = moves.unionByName(asked.distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("account_id").orderBy("day")  # the default frame takes in all rows of the day
    totals = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("views", "users", "active_days")}
    return moves.select("account_id", "day", "asked", *[t.alias(c) for c, t in totals.items()]).where("asked").drop("asked")


def deals_with_usage(mart: DataFrame, views: DataFrame, first: str, last: str, days: int = DAYS) -> DataFrame:
    """Each deal won or lost from ``first`` to ``last`` with its account's usage in the ``days`` days before."""
    deals = mart.where(F.col("stage_name").isin("CLOSED WON", "CLOSED LOST")).where(F.col("close_date").between(first, last))
    deals = deals.select("opportunity_id", "account_id", "close_date", (F.col("stage_name") == "CLOSED WON").alias("won"))
    seen = views.where(F.to_date("event_timestamp").between(F.date_sub(F.to_date(F.lit(first)), days), F.date_sub(F.to_date(F.lit(last)), 1)))
    asked = deals.where("account_id is not null").select("account_id", F.col("close_date").alias("day"))
    usage = usage_in_window(seen.select("account_id", "user_id", "event_timestamp"), asked, days).withColumnRenamed("day", "close_date")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("views", "users", "active_days")]
    return deals.join(usage, ["account_id", "close_date"], "left").select("opportunity_id", "account_id", "close_date", "won", *counts)


def usage_before_close(spark: SparkSession, folder: str, first: str = "2026-02-01", last: str = "2026-06-30") -> DataFrame:
    """How much accounts used the product in the 30 days before their deals were won or lost."""
    s = Staging(spark, folder)
    return deals_with_usage(s.mart, s.page_views, first, last)
