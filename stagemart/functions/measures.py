"""Forecast measures of the pipeline mart and the NULL sentinels of change detection."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five standard opportunity stages, as stored after normalisation.
ACCEPTED_STAGES = ["PROSPECTING", "QUALIFICATION", "NEGOTIATION", "CLOSED WON", "CLOSED LOST"]

# The three pipeline stage buckets.
STAGE_BUCKETS = ["Early Stage", "Late Stage", "Closed"]

# Stage -> pipeline bucket; any other stage, and NULL, falls in "Late Stage".
STAGE_BUCKET_OF = {
    "CLOSED WON": "Closed",
    "CLOSED LOST": "Closed",
    "PROSPECTING": "Early Stage",
    "QUALIFICATION": "Early Stage",
}
DEFAULT_BUCKET = "Late Stage"

# Stage -> win probability used for the weighted amount; any other stage, and NULL, weighs 0.50.
STAGE_WEIGHTS = {
    "PROSPECTING": Decimal("0.10"),
    "QUALIFICATION": Decimal("0.25"),
    "NEGOTIATION": Decimal("0.60"),
    "CLOSED WON": Decimal("1.00"),
    "CLOSED LOST": Decimal("0.00"),
}
DEFAULT_WEIGHT = Decimal("0.50")

MONEY = T.DecimalType(18, 2)
_WEIGHT_TYPE = "decimal(3,2)"

# Values that stand in for NULL when staged page views are compared for change.
TEXT_SENTINEL = "NA"
TIMESTAMP_SENTINEL = "1900-01-01 00:00:00"
NUMBER_SENTINEL = 0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_to_close(created: Column | str, close: Column | str) -> Column:
    """Calendar days from the date part of ``created`` to ``close``; negative allowed, NULL-safe."""
    return F.datediff(_col(close), F.to_date(_col(created))).cast("bigint")


def stage_bucket(stage: Column | str) -> Column:
    """Pipeline bucket of a normalised stage name, compared exactly."""
    s = _col(stage)
    expr = None
    for bucket in ("Closed", "Early Stage"):
        members = [k for k, v in STAGE_BUCKET_OF.items() if v == bucket]
        cond = s.isin(members)
        expr = F.when(cond, F.lit(bucket)) if expr is None else expr.when(cond, F.lit(bucket))
    return expr.otherwise(F.lit(DEFAULT_BUCKET))


def stage_weight(stage: Column | str) -> Column:
    """Win probability of a stage as an exact decimal."""
    s = _col(stage)
    expr = None
    for name, weight in STAGE_WEIGHTS.items():
        w = F.lit(weight).cast(_WEIGHT_TYPE)
        expr = F.when(s == name, w) if expr is None else expr.when(s == name, w)
    return expr.otherwise(F.lit(DEFAULT_WEIGHT).cast(_WEIGHT_TYPE))


def weighted_amount(amount: Column | str, stage: Column | str) -> Column:
    """``amount`` times the stage weight, computed exactly and rounded half away from zero to cents."""
    return (_col(amount) * stage_weight(stage)).cast(MONEY)


def null_sentinel(col: Column | str, data_type: T.DataType) -> Column:
    """Replace NULL by the comparison sentinel of its type: 'NA', 1900-01-01 00:00 or 0."""
    c = _col(col)
    if isinstance(data_type, T.StringType):
        return F.coalesce(c, F.lit(TEXT_SENTINEL))
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return F.coalesce(c, F.lit(TIMESTAMP_SENTINEL).cast(data_type))
    if isinstance(data_type, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(data_type, (T.IntegralType, T.DecimalType, T.FractionalType)):
        return F.coalesce(c, F.lit(NUMBER_SENTINEL).cast(data_type))
    raise TypeError(f"no NULL sentinel defined for {data_type.simpleString()}")
