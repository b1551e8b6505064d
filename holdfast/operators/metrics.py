"""Evaluate the measures of a semantic model by name, and list its fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.exact import exact_mean, exact_sum
from holdfast.functions.times import timestamp_literal, period_start
from holdfast.operators.customers import current_customers
from holdfast.operators.relational import splittable_join, union_by_name
from holdfast.operators.reports import analyst_view
from holdfast.semantic_model import (
    AGGREGATIONS,
    CONTACT_TABLE,
    CURRENT_VIEW,
    CUSTOMER_TABLE,
    STANDARD_MODEL,
    SemanticField,
    SemanticModel,
    SemanticTable,
)

_EXACT_AGGREGATIONS = {"avg": exact_mean, "sum": exact_sum}


def semantic_tables(
    scores: DataFrame, customers: DataFrame, contacts: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Return the DataFrame for each table in the standard model, keyed by name."""
    return {
        CUSTOMER_TABLE.name: analyst_view(scores, customers, contacts, as_of),
        CURRENT_VIEW: analyst_view(
            scores, current_customers(customers), contacts, as_of
        ),
        CONTACT_TABLE.name: contacts,
    }


def metrics(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
    subtotals: bool = False,
    model: SemanticModel = STANDARD_MODEL,
) -> DataFrame:
    """Aggregate the given measures, grouped by the given dimensions.

    * A measure is ``name`` or ``name:aggregation``; all must belong to one table.
    * A dimension is ``name``, or ``name:grain`` for time dimensions. It may be in a related table.
    * ``where`` maps dimensions to an accepted value or list of values. None matches null.
    * ``subtotals`` computes the full cube and adds ``rolled_up``, a bitmask of the dimensions
      aggregated away, with the first dimension in the most significant bit.

    Colons become underscores in output column names. An unknown name raises ``ValueError``.
    """
    where = where or {}
    table = model.table_of([name.partition(":")[0] for name in measures])
    validate_model(model, tables)
    df, fields = tables[table.name], table.dimensions
    requested = {name.partition(":")[0] for name in (*by, *where)}
    for relationship in model.relationships:
        parent_dims = relationship.one.dimensions
        if relationship.many == table and (
            related := sorted(requested & parent_dims.keys() - fields.keys())
        ):
            columns = (F.col(parent_dims[name].column).alias(name) for name in related)
            parent_df = tables[relationship.unique_rows].select(
                relationship.one.key, *columns
            )
            df = splittable_join(df, parent_df, [relationship.one.key], "left")
            fields |= {
                name: replace(parent_dims[name], column=name) for name in related
            }
    if unknown := requested - fields.keys():
        raise ValueError(f"{table.name} has no dimension {', '.join(sorted(unknown))}")

    for name, accepted in where.items():
        df = df.where(_isin_null_safe(_dimension_column(name, fields), accepted))
    df = df.withColumns(
        {_column_alias(name): _dimension_column(name, fields) for name in by}
    )
    group_columns = [_column_alias(name) for name in by]
    aggregates = [
        _measure_column(name, table).alias(_column_alias(name)) for name in measures
    ]
    if not subtotals:
        return df.groupBy(*group_columns).agg(*aggregates)
    cube = df.cube(*group_columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *aggregates
    )
    return cube.select("rolled_up", *group_columns, *map(_column_alias, measures))


def validate_model(model: SemanticModel, tables: Mapping[str, DataFrame]) -> None:
    """Raise ``ValueError`` if the model references a column missing from one of ``tables``."""
    for table in model.tables:
        referenced = {table.key, *(field.column for field in table.fields)}
        referenced |= {
            relationship.one.key
            for relationship in model.relationships
            if relationship.many == table
        }
        if table.name in tables and (
            unknown := referenced - set(tables[table.name].columns)
        ):
            raise ValueError(f"{table.name} has no column {', '.join(sorted(unknown))}")


def catalog(
    tables: Mapping[str, DataFrame], model: SemanticModel = STANDARD_MODEL
) -> DataFrame:
    """List each field's definition with the null and distinct counts of its source column.

    ``unlisted_rows`` counts the values that are not among a field's samples, if it declares any.
    """
    if unknown := {table.name for table in model.tables} - tables.keys():
        raise ValueError(f"there is no table {', '.join(sorted(unknown))}")
    validate_model(model, tables)
    return union_by_name(
        _profile_table(table, tables[table.name]) for table in model.tables
    )


def _profile_table(table: SemanticTable, df: DataFrame) -> DataFrame:
    """Profile all source columns in a single scan, returning one row per field."""
    columns = sorted({field.column for field in table.fields})
    stringified = df.select(*(F.col(column).cast("string") for column in columns))
    counts = (
        stringified.unpivot([], columns, "source", "value")
        .groupBy("source", "value")
        .count()
    )

    def profile_field(field: SemanticField) -> Column:
        matches_field = F.col("source") == field.column
        value = F.col("value")

        def count_where(condition: Column) -> Column:
            return F.coalesce(
                F.sum(F.when(matches_field & condition, F.col("count"))), F.lit(0)
            )

        has_samples = F.lit(bool(field.samples))
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(field.name).alias("field_name"),
            F.lit(field.kind).alias("kind"),
            F.lit(field.aggregation).cast("string").alias("aggregation"),
            F.lit(field.column).alias("source_column"),
            F.lit(field.description).alias("description"),
            count_where(value.isNull()).alias("null_rows"),
            F.count_if(matches_field & value.isNotNull()).alias("distinct_values"),
            F.when(has_samples, ",".join(sorted(field.samples))).alias("sample_values"),
            F.when(has_samples, count_where(~value.isin(*field.samples))).alias(
                "unlisted_rows"
            ),
        )

    return counts.agg(
        F.array(*map(profile_field, table.fields)).alias("fields")
    ).select(F.inline("fields"))


def _column_alias(name: str) -> str:
    return name.replace(":", "_")


def _dimension_column(name: str, fields: Mapping[str, SemanticField]) -> Column:
    field_name, _, grain = name.partition(":")
    field = fields[field_name]
    if grain and field.kind != "time_dimension":
        raise ValueError(f"{field.name} is not a time, so it takes no grain")
    return period_start(field.column, grain) if grain else F.col(field.column)


def _isin_null_safe(dimension: Column, accepted: object) -> Column:
    values = accepted if isinstance(accepted, (list, tuple, set)) else [accepted]
    literals = [
        timestamp_literal(value) if isinstance(value, datetime) else value
        for value in values
    ]
    return reduce(or_, map(dimension.eqNullSafe, literals), F.lit(False))


def _measure_column(name: str, table: SemanticTable) -> Column:
    measure_name, _, aggregation = name.partition(":")
    measure = table.measures[measure_name]
    aggregation = aggregation or measure.aggregation
    if aggregation not in AGGREGATIONS:
        raise ValueError(
            f"unknown aggregation {aggregation!r}; use {', '.join(AGGREGATIONS)}"
        )
    if measure.units and aggregation in _EXACT_AGGREGATIONS:
        return _EXACT_AGGREGATIONS[aggregation](measure.column, measure.units)
    return getattr(F, aggregation)(measure.column)
