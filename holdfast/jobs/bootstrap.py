"""Create the base tables and load the extracts into them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.jobs.parallel import run_in_parallel
from holdfast.operators.events import JSON_OPTIONS
from holdfast.operators.quality import first_violation
from holdfast.schemas import BASE_TABLES, SCORING_TABLES, TableSpec
from holdfast.sources.extracts import extract_path, read_extract
from holdfast.sources.folders import Folder
from holdfast.sources.warehouse import Warehouse

QUARANTINE = TableSpec.of(
    "quarantine", table_name="string", reason="string", row_json="string"
)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for one table: loaded and quarantined in this run, and total stored afterwards."""

    table_name: str
    loaded: int
    quarantined: int
    stored: int


def bootstrap(
    spark: SparkSession,
    root: str,
    data_dir: str,
    specs: Sequence[TableSpec] = SCORING_TABLES,
    validate: bool = True,
    reset: bool = False,
) -> list[LoadReport]:
    """Set up the warehouse at ``root`` and load the extracts for ``specs`` into empty tables.

    With ``validate``, rows with a missing required value or an over-length string are quarantined.
    Non-empty tables are skipped, so rerunning resumes an interrupted load.
    """
    warehouse = Warehouse(spark, root, reset)

    def bootstrap_table(spec: TableSpec) -> LoadReport:
        table = warehouse.table(spec)
        row_count = table.read().count()
        if row_count or spec not in specs:
            return LoadReport(spec.name, 0, 0, row_count)
        quarantined_count = load_extract(warehouse, data_dir, spec, validate)
        row_count = table.read().count()
        return LoadReport(spec.name, row_count, quarantined_count, row_count)

    return run_in_parallel(spark, bootstrap_table, BASE_TABLES)


def reports_to_df(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    """Convert load reports to a DataFrame with one row per report."""
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(report) for report in reports])
    )


def load_extract(
    warehouse: Warehouse, data_dir: str, spec: TableSpec, validate: bool = True
) -> int:
    """Idempotently append an extract to its table and return the number of quarantined rows."""
    df = read_extract(warehouse.spark, data_dir, spec)
    batch = f"{spec.name}-{Folder(warehouse.spark, extract_path(data_dir, spec)).fingerprint()}"
    quarantined_count = 0
    if validate:
        # Write to quarantine first, because a non-empty target table marks the load as complete.
        violation = first_violation(spec)
        quarantine = warehouse.table(QUARANTINE)
        invalid_df = df.where(violation.isNotNull()).select(
            F.lit(spec.name).alias("table_name"),
            violation.alias("reason"),
            F.to_json(F.struct(*spec.columns), JSON_OPTIONS).alias("row_json"),
        )
        quarantine.append(invalid_df, batch)
        quarantined_count = quarantine.added({}, {batch: 1}).count()
        df = df.where(violation.isNull())
    warehouse.table(spec).append(df, batch)
    return quarantined_count
