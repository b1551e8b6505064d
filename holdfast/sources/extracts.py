"""Read extracts, stored as one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.bank import Bank
from holdfast.schemas import SCORING_TABLES, TableSpec


def extract_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path to a table's extract."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an extract with its declared schema to avoid a schema inference job."""
    return spark.read.schema(spec.ddl).parquet(extract_path(data_dir, spec))


def read_bank(spark: SparkSession, data_dir: str) -> Bank:
    """Read the five extracts used to score customers."""
    return Bank(*(read_extract(spark, data_dir, spec) for spec in SCORING_TABLES))
