"""Data quality checks for schema conformance, column constraints and key integrity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import timestamp_literal
from holdfast.operators.relational import union_by_name
from holdfast.schemas import WRITE_TIME, Field, TableSpec

Tables = Mapping[TableSpec, DataFrame]


def conform_to_schema(
    df: DataFrame, spec: TableSpec, written_at: datetime
) -> DataFrame:
    """Reorder and cast the columns of ``df`` to the table schema, matching them by name.

    Missing columns get their defaults, while nulls in supplied columns are preserved. An unknown
    column or a missing required column raises ``ValueError``.
    """
    input_columns = {column.lower() for column in df.columns}
    if unknown := input_columns - set(spec.columns):
        raise ValueError(f"{spec.name} has no column {', '.join(sorted(unknown))}")
    if (
        missing := {field.name for field in spec.fields if field.required}
        - input_columns
    ):
        raise ValueError(f"{spec.name} needs the column {', '.join(sorted(missing))}")
    defaults = {
        field.name: (
            timestamp_literal(written_at)
            if field.default is WRITE_TIME
            else F.lit(field.default)
        )
        for field in spec.fields
        if field.name not in input_columns
    }
    casts = [
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in spec.fields
    ]
    return df.withColumns(defaults).selectExpr(*casts)


def first_violation(spec: TableSpec) -> Column:
    """Return a row's first constraint violation, such as ``too_long: email``, or null if valid."""
    checks = [
        f"concat({_violation_sql(field)}, ': {field.name}')"
        for field in _constrained_fields(spec)
    ]
    return F.expr(f"coalesce({', '.join([*checks, 'string(NULL)'])})")


def constraint_violations(tables: Tables) -> DataFrame:
    """Return one row per value that violates a not-null or maximum length constraint."""
    return union_by_name(_find_violations(df, spec) for spec, df in tables.items())


def duplicate_keys(tables: Tables) -> DataFrame:
    """Find key values shared by multiple rows. ``variants`` is 1 if the rows are identical."""
    return union_by_name(
        _find_duplicates(df, spec, column)
        for spec, df in tables.items()
        for column in (spec.key, *spec.unique)
    )


def orphan_keys(tables: Tables) -> DataFrame:
    """Find customer and account foreign keys missing from the parent table, with row counts."""
    return union_by_name(
        _find_orphans(df, spec, tables[spec.parent])
        for spec, df in tables.items()
        if spec.parent
    )


def table_counts(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    return union_by_name(
        df.selectExpr(f"'{spec.name}' AS table_name", "count(*) AS row_count")
        for spec, df in tables.items()
    )


def _constrained_fields(spec: TableSpec) -> list[Field]:
    return [field for field in spec.fields if field.required or field.limit]


def _violation_sql(field: Field) -> str:
    missing = (
        f"WHEN {field.name} IS NULL THEN 'missing_required'" if field.required else ""
    )
    too_long = (
        f"WHEN length({field.name}) > {field.limit} THEN 'too_long'"
        if field.limit
        else ""
    )
    return f"CASE {missing} {too_long} END"


def _find_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    checks = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.expr(f"{_violation_sql(field)} AS rule"),
            F.expr(f"length(string({field.name})) AS actual_length"),
        )
        for field in _constrained_fields(spec)
    ]
    return (
        df.where(first_violation(spec).isNotNull())
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("record_id"),
            F.inline(F.array(*checks)),
        )
        .where("rule IS NOT NULL")
    )


def _find_duplicates(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    # Compare rows by a 128-bit hash to keep long strings out of the shuffle. xxhash64 skips
    # nulls, so each value is followed by a null indicator.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in spec.columns)
    hashes = [
        F.expr(f"xxhash64({salt}, {hash_inputs}) AS half_{salt}") for salt in (0, 1)
    ]
    variants = df.where(f"{column} IS NOT NULL").groupBy(column, *hashes).count()
    return (
        variants.groupBy(column)
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS variants"))
        .where("row_count > 1")
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS key_value",
            "row_count",
            "variants",
        )
    )


def _find_orphans(df: DataFrame, spec: TableSpec, parent_df: DataFrame) -> DataFrame:
    key = spec.parent.key
    orphans = (
        df.groupBy(key).count().join(parent_df.select(key).distinct(), key, "left_anti")
    )
    return orphans.selectExpr(
        f"'{spec.name}' AS table_name", f"{key} AS key_value", "count AS row_count"
    )
