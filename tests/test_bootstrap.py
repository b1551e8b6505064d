"""Tests for loading extracts into a new warehouse."""

from __future__ import annotations

import json

import pytest

from holdfast.jobs.bootstrap import QUARANTINE, LoadReport, bootstrap
from holdfast.plans.tables import bootstrap_tables
from holdfast.schemas import BASE_TABLES, CUSTOMERS, SCORING_TABLES, TRANSACTIONS
from holdfast.sources.warehouse import Warehouse
from tests.support import (
    customer,
    read_extract_rows,
    make_df,
    posting,
    collect_rows,
    run_with_crashes,
    values,
    write_extracts,
)


@pytest.fixture
def extracts(tmp_path) -> str:
    customers = [
        customer("twice"),
        customer("twice"),
        customer("at-limit", segment="🍜" * 30),
        customer("padded", segment="s" * 30 + " "),
        customer("nameless", full_name=None),
    ]
    return write_extracts(tmp_path, {CUSTOMERS: customers, TRANSACTIONS: [posting()]})


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def is_valid(row, spec) -> bool:
    return not any(
        (
            field.required
            if row[field.name] is None
            else len(row[field.name]) > field.limit
        )
        for field in spec.fields
        if row[field.name] is None or field.limit
    )


def test_bootstrap_loads_all_valid_rows_and_is_idempotent(spark, awkward_dir):
    expected = []
    for spec in BASE_TABLES:
        rows = read_extract_rows(awkward_dir, spec) if spec in SCORING_TABLES else []
        valid_count = sum(is_valid(row, spec) for row in rows)
        expected += [
            (1, spec.name, valid_count, len(rows) - valid_count, valid_count),
            (2, spec.name, 0, 0, valid_count),
        ]
    result_df = bootstrap_tables(spark, awkward_dir)
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_bootstrap_loads_rows_exactly_once_despite_crashes(spark, root, extracts):
    assert run_with_crashes(lambda: bootstrap(spark, root, extracts)) >= 2
    warehouse = Warehouse(spark, root)
    loaded_ids = values(warehouse.table(CUSTOMERS).read(), "customer_id")
    assert loaded_ids == ["at-limit", "twice", "twice"]
    quarantined_rows = [
        (row["table_name"], json.loads(row["row_json"])["customer_id"], row["reason"])
        for row in collect_rows(warehouse.table(QUARANTINE).read())
    ]
    assert sorted(quarantined_rows) == [
        ("bank_customers", "nameless", "missing_required: full_name"),
        ("bank_customers", "padded", "too_long: segment"),
    ]


def test_bootstrap_skips_non_empty_table_unless_reset(spark, root, extracts):
    Warehouse(spark, root).table(CUSTOMERS).append(
        make_df(spark, CUSTOMERS, [customer()]), "manual"
    )
    reports = bootstrap(spark, root, extracts)
    assert LoadReport("bank_customers", 0, 0, 1) in reports
    assert LoadReport("transaction_ledger", 1, 0, 1) in reports
    assert LoadReport("bank_customers", 3, 2, 3) in bootstrap(
        spark, root, extracts, reset=True
    )
