"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_string(col: Column | str) -> Column:
    """Trim surrounding U+0020 spaces, then upper-case by full Unicode rules.

    Spark's ``trim`` removes only the space character, so tabs and other white space stay, and
    ``upper`` follows Java's full case mapping (``ß`` becomes ``SS``). NULL stays NULL and ``''``
    stays ``''``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def normalise_role(role: str | None) -> str | None:
    """Normalise a role name given by a caller the same way as ``clean_string`` does for data."""
    if role is None:
        return None
    return role.strip(" ").upper()


def normalise_env(env: str | None) -> str | None:
    """Environment names compare lower-case."""
    return None if env is None else env.lower()
