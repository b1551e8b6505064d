"""Tests for semantic model parsing, validation and catalog column statistics."""

from __future__ import annotations

import pytest

from holdfast.operators.metrics import metrics
from holdfast.plans.reports import semantic_catalog
from holdfast.schemas import CONTACTS
from holdfast.semantic_model import STANDARD_MODEL_TOML, SemanticModel
from tests.support import (
    AS_OF,
    contact,
    read_extract_rows,
    make_df,
    collect_rows,
    run_reference_sql,
    values,
)


def test_catalog_statistics_match_source_tables(spark, awkward_dir):
    tables = {
        "analyst_view": collect_rows(run_reference_sql(awkward_dir, "analyst_view")),
        "interventions": read_extract_rows(awkward_dir, CONTACTS),
    }
    fields = collect_rows(semantic_catalog(spark, awkward_dir))
    assert len({(field["table_name"], field["field_name"]) for field in fields}) == 23
    for field in fields:
        column = [row[field["source_column"]] for row in tables[field["table_name"]]]
        samples = field["sample_values"] and [None, *field["sample_values"].split(",")]
        assert field["null_rows"] == column.count(None)
        assert field["distinct_values"] == len(set(column) - {None})
        assert field["unlisted_rows"] == (
            samples and sum(value not in samples for value in column)
        )
    assert "HIGH,LOW,MEDIUM" in {field["sample_values"] for field in fields}


def test_custom_toml_fields_can_be_evaluated(spark):
    custom_fields = (
        '{ name = "who", kind = "dimension", column = "customer_id", description = "the id" },'
        '{ name = "worst", kind = "measure", column = "churn_score", aggregation = "max",'
        ' description = "the highest score" }, { name = "emails_sent",'
    )
    model = SemanticModel.from_toml(
        STANDARD_MODEL_TOML.replace('{ name = "emails_sent",', custom_fields)
    )
    contacts_df = make_df(
        spark, CONTACTS, [contact(AS_OF, churn_score=score) for score in (0.7, 0.9)]
    )
    result_df = metrics({"interventions": contacts_df}, ["worst"], ["who"], model=model)
    assert values(result_df, "who", "worst") == [("C1", 0.9)]


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ('column = "intervention_id"', 'column = "colour"', "no column colour"),
        ('aggregation = "count"', 'aggregation = "median"', "unknown aggregation"),
        ('name = "email",', 'name = "full_name",', "full_name is declared twice"),
        ('one = "analyst_view"', 'one = "elsewhere"', "unknown entry"),
    ],
)
def test_invalid_model_is_rejected(spark, empty_dir, old, new, complaint):
    with pytest.raises(ValueError, match=complaint):
        model = SemanticModel.from_toml(STANDARD_MODEL_TOML.replace(old, new))
        semantic_catalog(spark, empty_dir, model=model)
