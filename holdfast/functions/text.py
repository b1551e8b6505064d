"""Column expressions for text processing."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"[\p{L}\p{Nd}]+"


def words(column: str) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null text yields an empty array."""
    tokens = F.regexp_extract_all(F.coalesce(column, F.lit("")), F.lit(_WORD), 0)
    return F.transform(tokens, F.lower)


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Render ``template``, replacing each ``{name}`` with that column's value verbatim."""
    parts = []
    for literal_text, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"unknown placeholder {{{name}}}; choose from {', '.join(values)}"
            )
        parts.append(values[name])
    return F.concat(*parts)


def stable_id(*columns: Column) -> Column:
    """Hash the given columns into a deterministic 36-character id in UUID format."""
    digest = F.md5(F.to_json(F.array(*columns)))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
