"""The warehouse directory, which holds the base tables, derived tables and checkpoints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from holdfast.bank import Bank
from holdfast.schemas import BASE_TABLES, SCORING_TABLES, TableSpec
from holdfast.sources.extracts import extract_path
from holdfast.sources.folders import Folder
from holdfast.sources.tables import (
    AppendTable,
    DailyTable,
    KeyedTable,
    BatchMarkers,
    Snapshots,
)


class Warehouse:
    """Opens the warehouse at ``root``, creating the six empty base tables on first use.

    ``reset`` creates a new version with empty tables. Previous versions are retained on disk.
    """

    def __init__(self, spark: SparkSession, root: str, reset: bool = False) -> None:
        snapshots = Snapshots(Folder(spark, root))
        if reset or not snapshots.exists():
            with snapshots.publishing() as staging:
                staging.write_note(
                    "tables",
                    {spec.name: _serialize_schema(spec) for spec in BASE_TABLES},
                )
                for spec in BASE_TABLES:
                    (staging / spec.name).create()
        self.spark = spark
        self.folder = snapshots.current()

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Warehouse:
        """Open an existing warehouse or raise, so a mistyped path does not create a new one."""
        if not Snapshots(Folder(spark, root)).exists():
            raise FileNotFoundError(
                f"there is no warehouse at {root}; bootstrap creates one"
            )
        return cls(spark, root)

    def table(self, spec: TableSpec) -> AppendTable:
        """Return an append-only table. It reads as empty if it has never been written."""
        return AppendTable(self.folder / spec.name, spec)

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        """Return a table with one row per key that supports upserts."""
        return KeyedTable(self.folder / spec.name, spec)

    def daily_table(self, spec: TableSpec) -> DailyTable:
        """Return a date-partitioned table that supports partition overwrites."""
        return DailyTable(self.folder / spec.name, spec)

    def checkpoint(self, job_name: str) -> Folder:
        """Return the checkpoint directory for a streaming job's offsets and state."""
        return self.folder / "checkpoints" / job_name

    def attach_extracts(
        self, data_dir: str, specs: Sequence[TableSpec] = SCORING_TABLES
    ) -> None:
        """Register extracts in place as their tables' initial data instead of loading them."""
        for spec in specs:
            self.table(spec).attach(extract_path(data_dir, spec))

    def bank(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> Bank:
        """Read the scoring tables, filtering fact tables to event times in ``[since, until)``."""
        return Bank(*(self.table(spec).read(since, until) for spec in SCORING_TABLES))

    def marks(self) -> dict[str, BatchMarkers]:
        """Return the high-water marks of each scoring table."""
        return {spec.name: self.table(spec).marks() for spec in SCORING_TABLES}

    def added(
        self, start: Mapping[str, BatchMarkers], end: Mapping[str, BatchMarkers]
    ) -> Bank:
        """Return the rows appended to the scoring tables between two sets of high-water marks."""
        return Bank(
            *(
                self.table(spec).added(start[spec.name], end[spec.name])
                for spec in SCORING_TABLES
            )
        )


def _serialize_schema(spec: TableSpec) -> list[dict]:
    return [
        {
            "name": field.name,
            "type": field.type,
            "limit": field.limit,
            "required": field.required,
        }
        for field in spec.fields
    ]
