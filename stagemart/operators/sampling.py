"""Repeatable row sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 53


def hash_uniform(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends only on ``key`` and ``seed``."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), k)
    return F.pmod(h, F.lit(_UNIT)) / F.lit(float(_UNIT))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by ``key`` and ``seed``.

    Unlike ``DataFrame.sample`` the choice does not depend on partitioning or task order, so a rerun,
    a retried task or another cluster size returns the same rows. It is a filter, so it runs inside
    the scan's codegen stage and reads nothing twice.
    """
    return df.where(hash_uniform(key, seed) < F.lit(fraction))
