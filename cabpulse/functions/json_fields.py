"""Strict parsing of top-level JSON fields inside the JVM.

``from_json`` with a typed schema is too lenient for untrusted input: it ignores trailing text after
the object, and keeps the earlier value of a duplicate key when the later one has the wrong type.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabpulse.functions import clock

INSTANT = "instant"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d(:?\d\d)?)\z"
_SHORT_INTEGER = r"(?:0|[1-9]\d{0,17})"


@dataclass(frozen=True)
class JsonField:
    """Maps the JSON field ``name`` to ``column``; ``kind`` is ``"int"``, ``"bigint"`` or ``INSTANT``."""

    name: str
    kind: str
    column: str


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def parse_strict_json(text: Column, fields: Sequence[JsonField]) -> Column:
    """Parse ``text`` as the first element of a two-element array, so that trailing content is an error.

    The second element is a sentinel with a checksum of the text, so input that closes the array cannot forge it.
    """
    fields_ddl = ", ".join(
        f"`{field.name}`: {'string' if field.kind == INSTANT else 'variant'}"
        for field in fields
    )
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":"'), _checksum(text), F.lit('"}]')
    )
    # ``from_json`` continues past a syntax error inside a requested field; ``json_array_length`` does not.
    is_well_formed = F.json_array_length(wrapped_json) == 2
    return F.when(
        is_well_formed,
        F.from_json(
            wrapped_json,
            f"array<struct<{fields_ddl}, _seal: string>>",
            _STRICT_JSON_OPTIONS,
        ),
    )


def extract_valid_object(text: Column, parsed: Column) -> Column:
    """Return the object from ``parse_strict_json``, or null if the text is not exactly one complete object."""
    return F.when(F.get(parsed, 1)["_seal"] == _checksum(text), F.get(parsed, 0))


def extract_typed_value(json_object: Column, field: JsonField) -> Column:
    """Return a field's value if it is an in-range integer or an ISO timestamp with an offset, otherwise null."""
    value = json_object[field.name]
    if field.kind == INSTANT:
        return F.when(
            value.rlike(_ISO_INSTANT), clock.from_instant(value.try_cast("timestamp"))
        )
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(field.kind))


def has_plain_layout(text: Column, fields: Sequence[JsonField]) -> Column:
    """Check whether the text has exactly these fields, in order, as integers, and so can skip the JSON parser."""
    fields_pattern = ", ?".join(
        f'"{re.escape(field.name)}":{_SHORT_INTEGER}' for field in fields
    )
    return text.rlike(rf"\A\{{{fields_pattern}\}}\z")


def extract_plain_value(
    text: Column, fields: Sequence[JsonField], field: JsonField
) -> Column:
    """Extract a field's value by position from text that satisfies ``has_plain_layout``."""
    position = fields.index(field) + 1
    prefix = (
        F.substring_index(text, "}", 1)
        if position == len(fields)
        else F.substring_index(text, ",", position)
    )
    return F.substring_index(prefix, ":", -1).try_cast(field.kind)
