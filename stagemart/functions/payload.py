"""Reading the page-view payload, a JSON object held as text in the raw log.

The payload is parsed once into a VARIANT with ``try_parse_json``: text that is not valid JSON, or
that repeats a key at any level, parses to NULL and therefore counts as absent. The parser stops at the end of
the first value and ignores what follows, so the payload is read as the first item of a list whose second
item is a checksum of the payload; the checksum is in its place only if the payload is one whole value. Fields are
read by case-sensitive path with ``try_variant_get``. A JSON ``null`` is a non-NULL variant, but reading it
as a string gives SQL NULL, so tests on the extracted text treat a missing key and a JSON null alike.
Everything stays inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output column -> JSON path inside the payload, for the text fields.
TEXT_FIELDS = {
    "user_id": "$[0].user_id",
    "page_name": "$[0].page_name",
    "session_id": "$[0].session_id",
    "module": "$[0].properties.module",
    "browser": "$[0].properties.browser",
}
DURATION_PATH = "$[0].properties.duration_ms"


def parse_payload(payload: Column | str) -> Column:
    """A list of the payload and its checksum as a VARIANT; NULL for invalid JSON or a repeated key."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(F.concat(F.lit("["), c, F.lit(","), F.xxhash64(c).cast("string"), F.lit("]")))


def whole_payload(payload: Column | str, variant: Column) -> Column:
    """``variant`` as parsed, or NULL if other text follows the payload's first JSON value."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.when(F.try_variant_get(variant, "$[1]", "bigint") == F.xxhash64(c), variant)


def text_field(variant: Column, path: str) -> Column:
    """A field as text: numbers as written, JSON null or a missing key as NULL."""
    return F.try_variant_get(variant, path, "string")


def duration_ms(variant: Column) -> Column:
    """``properties.duration_ms`` rounded half away from zero to a whole number.

    Reading the value as ``decimal(38,0)`` rounds fractions half away from zero and holds values above
    the 32-bit range; the result is then a bigint. Non-numeric values give NULL.
    """
    return F.try_variant_get(variant, DURATION_PATH, "decimal(38,0)").cast("bigint")


def payload_is_object(payload: Column | str, variant: Column) -> Column:
    """True when the text parsed as JSON and its top-level value is an object."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(variant.isNotNull() & c.rlike(r"^\s*\{"), F.lit(False))


def payload_columns(variant: Column) -> dict[str, Column]:
    """All staged payload fields, keyed by output column name."""
    cols = {name: text_field(variant, path) for name, path in TEXT_FIELDS.items()}
    cols["duration_ms"] = duration_ms(variant)
    return cols
