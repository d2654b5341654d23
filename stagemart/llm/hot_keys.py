"""Joining rows to facts about their keys when a few keys may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """``rows`` with the columns of ``facts``, which holds each key of ``rows`` once and in ``n`` its number of rows.

    Keys with over a thousandth of all rows are fewer than a thousand, so their facts are broadcast and
    their rows stay where they are. All other rows are exchanged by key.
    """
    total = facts.agg(F.sum(n)).first()[0] or 0
    hot = F.broadcast(facts.where(F.col(n) > total // HOT_SHARE + 1))
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(facts, key))
