"""Column classification tags and the role-based mask they drive.

Tags live in each column's Spark metadata under ``governance_tags`` as ``{tag: value}``. Parquet keeps
field metadata, so tags written with a table are read back from it. A type-changing cast drops
metadata, so models tag their output again after every build, as a post-build step would.

Masking is a projection: for a role that is not exempt from a tag value, the column becomes a typed
NULL. It protects shared copies of a table, not the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagemart.functions.text import normalise_env, normalise_role

TAG_METADATA_KEY = "governance_tags"
FINANCIAL_TAG = "PII_FINANCIAL"

# Environments whose built tables carry governance tags; other targets (developer sandboxes) do not.
TAGGED_ENVIRONMENTS = ("preprod", "prod")

# Tag value -> roles that see real values. Every other role, unknown roles and NULL see NULL.
VISIBLE_TO = {
    "amount": ("ADMIN", "DEVELOPER", "ANALYST"),
    "arr": ("ADMIN",),
}


def tag_columns(df: DataFrame, tags: dict[str, tuple[str, str]], env: str | None) -> DataFrame:
    """Attach ``{column: (tag, value)}`` to ``df``'s columns when ``env`` is tagged.

    Existing metadata is merged, not replaced, and setting the same tag twice is a no-op.
    """
    if normalise_env(env) not in TAGGED_ENVIRONMENTS or not tags:
        return df
    fields = {f.name: f for f in df.schema.fields}
    out = df
    for column, (tag, value) in tags.items():
        if column not in fields:
            continue
        meta = dict(fields[column].metadata or {})
        current = dict(meta.get(TAG_METADATA_KEY, {}))
        current[tag] = value
        meta[TAG_METADATA_KEY] = current
        out = out.withMetadata(column, meta)
    return out


def column_tags(schema: T.StructType) -> list[tuple[str, str, str]]:
    """``(column, tag, value)`` for every tag in ``schema``'s field metadata."""
    out = []
    for f in schema.fields:
        for tag, value in sorted((f.metadata or {}).get(TAG_METADATA_KEY, {}).items()):
            out.append((f.name, tag, value))
    return out


def stored_classification(schema: T.StructType, tag: str = FINANCIAL_TAG) -> dict[str, str]:
    """Column -> value of ``tag``, as a published table carries it."""
    return {column: value for column, name, value in column_tags(schema) if name == tag}


def is_visible(tag_value: str, role: str | None) -> bool:
    r = normalise_role(role)
    return r is not None and r in VISIBLE_TO.get(tag_value, ())


def mask_columns(df: DataFrame, role: str | None, classification: dict[str, str]) -> DataFrame:
    """NULL out each classified column (``{column: tag value}``) that ``role`` may not see.

    Rows are never removed and other columns are untouched; column metadata is kept.
    """
    fields = {f.name: f for f in df.schema.fields}
    cols = []
    for name in df.columns:
        value = classification.get(name)
        if value is not None and not is_visible(value, role):
            f = fields[name]
            cols.append(F.lit(None).cast(f.dataType).alias(name, metadata=f.metadata))
        else:
            cols.append(F.col(name))
    return df.select(*cols)
