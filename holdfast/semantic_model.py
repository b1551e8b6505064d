"""Semantic layer definitions, declared by analysts in a file such as ``semantic_model.toml``."""

from __future__ import annotations

import tomllib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from importlib import resources

KINDS = ("dimension", "time_dimension", "measure")
AGGREGATIONS = ("avg", "sum", "min", "max", "count", "count_distinct")


@dataclass(frozen=True)
class SemanticField:
    """A dimension or measure. ``units`` is a fixed-point scale factor for exact sums and means."""

    name: str
    kind: str
    column: str
    description: str
    aggregation: str | None = None
    units: int | None = None
    samples: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in KINDS or not self.description.strip():
            raise ValueError(
                f"{self.name} needs a description and a kind: {', '.join(KINDS)}"
            )
        if self.aggregation not in (
            AGGREGATIONS if self.kind == "measure" else (None,)
        ):
            raise ValueError(
                f"{self.name}: unknown aggregation {self.aggregation!r} for a {self.kind}"
            )


@dataclass(frozen=True)
class SemanticTable:
    """A table's key, its measures, and the dimensions used to group or filter them."""

    name: str
    key: str
    fields: tuple[SemanticField, ...]

    def __post_init__(self) -> None:
        _require_unique_names(f"{self.name}.{field.name}" for field in self.fields)

    @property
    def measures(self) -> dict[str, SemanticField]:
        """The measures, keyed by name."""
        return {field.name: field for field in self.fields if field.kind == "measure"}

    @property
    def dimensions(self) -> dict[str, SemanticField]:
        """The dimensions, including time dimensions, keyed by name."""
        return {field.name: field for field in self.fields if field.kind != "measure"}


@dataclass(frozen=True)
class Relationship:
    """A many-to-one join that exposes the dimensions of ``one`` to the measures of ``many``.

    ``many`` holds the foreign key. ``unique_rows`` names the version of ``one`` that is
    deduplicated by key, so that join fan-out cannot inflate the measures.
    """

    many: SemanticTable
    one: SemanticTable
    unique_rows: str


@dataclass(frozen=True)
class SemanticModel:
    """Tables and the relationships between them."""

    tables: tuple[SemanticTable, ...]
    relationships: tuple[Relationship, ...] = ()

    @classmethod
    def from_toml(cls, text: str) -> SemanticModel:
        """Parse a model from TOML text. Raise ``ValueError`` if the definition is invalid."""
        config = tomllib.loads(text)
        try:
            tables = tuple(map(_table, config["tables"]))
            _require_unique_names(table.name for table in tables)
            by_name = {table.name: table for table in tables}
            relationships = (
                Relationship(
                    by_name[entry["many"]], by_name[entry["one"]], entry["unique_rows"]
                )
                for entry in config.get("relationships", ())
            )
            return cls(tables, tuple(relationships))
        except (KeyError, TypeError) as exc:
            raise ValueError(
                f"the model has a missing or unknown entry: {exc}"
            ) from exc

    def table_of(self, measures: Sequence[str]) -> SemanticTable:
        """Return the table that defines all of the given measures."""
        known = {name for table in self.tables for name in table.measures}
        if unknown := set(measures) - known:
            raise ValueError(f"unknown measure {', '.join(sorted(unknown))}")
        for table in self.tables:
            if measures and set(measures) <= set(table.measures):
                return table
        raise ValueError("name at least one measure, and all from the same table")


def _table(entry: dict) -> SemanticTable:
    fields = (
        SemanticField(**{"column": field["name"], **field}) for field in entry["fields"]
    )
    return SemanticTable(**entry | {"fields": tuple(fields)})


def _require_unique_names(names: Iterable[str]) -> None:
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"{', '.join(duplicates)} is declared twice")


STANDARD_MODEL_TOML = (resources.files(__package__) / "semantic_model.toml").read_text(
    encoding="utf-8"
)
STANDARD_MODEL = SemanticModel.from_toml(STANDARD_MODEL_TOML)
CUSTOMER_TABLE, CONTACT_TABLE = STANDARD_MODEL.tables

# The analyst view restricted to each customer's latest registration.
CURRENT_VIEW = "current_analyst_view"
