"""The sales forecast mart and the restricted revenue table.

The mart has one row per staged opportunity with its account's context and three measures: days to
close, pipeline stage bucket and probability-weighted amount. It is published only if its schema
matches the declared 14-column contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagemart.functions.measures import days_to_close, stage_bucket, weighted_amount
from stagemart.operators.governance import FINANCIAL_TAG, mask_columns, tag_columns
from stagemart.operators.quality import enforce_contract

S, TS = T.StringType(), T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

# The declared output contract of the published mart, in column order.
MART_CONTRACT = T.StructType(
    [
        T.StructField("opportunity_id", S),
        T.StructField("account_id", S),
        T.StructField("account_name", S),
        T.StructField("industry", S),
        T.StructField("customer_tier", S),
        T.StructField("billing_state", S),
        T.StructField("owner_id", S),
        T.StructField("stage_name", S),
        T.StructField("amount", MONEY),
        T.StructField("close_date", T.DateType()),
        T.StructField("created_date", TS),
        T.StructField("days_to_close", T.LongType()),
        T.StructField("pipeline_stage_bucket", S),
        T.StructField("weighted_amount", MONEY),
    ]
)
MART_TABLE = "revops_pipeline"

# Column classification of each built table: column -> tag value of PII_FINANCIAL.
OPPORTUNITY_CLASSIFICATION = {"amount": "amount"}
MART_CLASSIFICATION = {"amount": "amount", "weighted_amount": "amount"}
RESTRICTED_REVENUE_CLASSIFICATION = {"revenue_amount": "arr"}

ACCOUNT_CONTEXT = ["account_name", "industry", "customer_tier", "billing_state"]


def tags_of(classification: dict[str, str]) -> dict[str, tuple[str, str]]:
    return {c: (FINANCIAL_TAG, v) for c, v in classification.items()}


def enrich_left(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left equi-join adding ``columns`` of ``dim``; unmatched fact rows keep NULL there.

    No join strategy is forced: Catalyst and adaptive execution broadcast the dimension when its
    measured size allows and otherwise shuffle both sides, splitting a hot key's partition.
    """
    return fact.join(dim.select(key, *columns), key, "left")


def enrich_with_accounts(opportunities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opportunities with their account's name, industry, tier and state."""
    return enrich_left(opportunities, accounts, "account_id", ACCOUNT_CONTEXT)


def pipeline_mart(opportunities: DataFrame, accounts: DataFrame, *lead: str) -> DataFrame:
    """One row per staged opportunity: account context plus days to close, bucket and weighted amount.

    Columns of ``opportunities`` named in ``lead`` come first.
    """
    o = enrich_with_accounts(opportunities, accounts)
    return o.select(
        *lead,
        "opportunity_id",
        "account_id",
        "account_name",
        "industry",
        "customer_tier",
        "billing_state",
        "owner_id",
        "stage_name",
        "amount",
        "close_date",
        "created_date",
        days_to_close("created_date", "close_date").alias("days_to_close"),
        stage_bucket("stage_name").alias("pipeline_stage_bucket"),
        weighted_amount("amount", "stage_name").alias("weighted_amount"),
    )


def publishable_mart(opportunities: DataFrame, accounts: DataFrame, env: str | None = "prod") -> DataFrame:
    """The mart checked against its contract and tagged for ``env``; raises if the contract fails."""
    mart = enforce_contract(pipeline_mart(opportunities, accounts), MART_CONTRACT)
    return tag_columns(mart, tags_of(MART_CLASSIFICATION), env)


def opportunities_as_role(opportunities: DataFrame, role: str | None) -> DataFrame:
    """Staged opportunities as a build under ``role`` stores them (the mask applies to the builder)."""
    return mask_columns(opportunities, role, OPPORTUNITY_CLASSIFICATION)


def restricted_revenue(accounts_raw: DataFrame, env: str | None = "prod") -> DataFrame:
    """Account annual recurring revenue, tagged so that only administrators can read it."""
    out = accounts_raw.select(
        F.col("account_id").cast(S).alias("account_id"),
        F.col("arr").cast(MONEY).alias("revenue_amount"),
    )
    return tag_columns(out, tags_of(RESTRICTED_REVENUE_CLASSIFICATION), env)


__all__ = [
    "MART_CONTRACT",
    "MART_TABLE",
    "opportunities_as_role",
    "pipeline_mart",
    "publishable_mart",
    "restricted_revenue",
]
