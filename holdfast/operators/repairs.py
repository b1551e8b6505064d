"""Repair common producer formatting errors in message envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repair_envelope(body: Column) -> Column:
    """Apply each repair rule once. Null and malformed bodies are returned unchanged.

    1. Unwrap a body that is a single-element array.
    2. Unwrap a single-element array payload, or parse a string payload containing a JSON object.
    3. Trim spaces from a string ``event_type`` and convert it to upper case.
    """
    parsed = _try_parse_json(body)
    unwrapped = _unwrap_single_element(parsed)
    fields = F.coalesce(unwrapped, parsed).try_cast("map<string, variant>")
    repaired = F.to_json(F.transform_values(fields, _repair_field))
    return F.coalesce(F.nullif(repaired, F.to_json(fields)), F.to_json(unwrapped), body)


def _repair_field(name: Column, value: Column) -> Column:
    text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    parsed = _try_parse_json(text)
    parsed_object = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)
    repaired = F.when(
        name == "payload", F.coalesce(_unwrap_single_element(value), parsed_object)
    ).when(name == "event_type", F.upper(F.trim(text)).cast("variant"))
    return F.coalesce(repaired, value)


def _try_parse_json(text: Column) -> Column:
    """Parse ``text`` as JSON, returning null unless it is one value with no trailing content."""
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(F.format_string("[%s,%d]", text, sentinel)).try_cast(
        "array<variant>"
    )
    return F.when(
        text.isNotNull() & (F.get(wrapped, 1).try_cast("bigint") == sentinel),
        F.get(wrapped, 0),
    )


def _unwrap_single_element(value: Column) -> Column:
    elements = value.try_cast("array<variant>")
    return F.when(F.size(elements) == 1, F.get(elements, 0))
