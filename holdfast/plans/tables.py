"""Load, merge and audit the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.backfill import write_customer_history
from holdfast.jobs.bootstrap import reports_to_df, bootstrap
from holdfast.jobs.ledger import KEYED_LEDGER, build_keyed_ledger, merge_into_ledger
from holdfast.operators import contacts, customers, quality
from holdfast.operators.events import parse_messages
from holdfast.operators.relational import union_by_name
from holdfast.plans.inputs import read_archived_messages, scratch_warehouse
from holdfast.schemas import BASE_TABLES, CONTACTS, CUSTOMERS, TRANSACTIONS
from holdfast.sources.extracts import read_extract
from holdfast.sources.folders import scratch_folder


def bootstrap_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the base tables, then rerun to show that populated tables are skipped."""
    root = scratch_folder(spark, "warehouse").path
    return union_by_name(
        reports_to_df(spark, bootstrap(spark, root, data_dir)).selectExpr(
            f"{run_no} AS run_no", "*"
        )
        for run_no in (1, 2)
    )


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest registration for each customer."""
    return customers.current_customers(read_extract(spark, data_dir, CUSTOMERS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's full profile history from stored and streamed registrations."""
    warehouse = scratch_warehouse(spark, data_dir, CUSTOMERS)
    registrations = parse_messages(read_archived_messages(spark, data_dir), "USER")
    warehouse.table(CUSTOMERS).append(registrations.drop("msg_offset"), "archive")
    return write_customer_history(warehouse)


def ledger_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the ledger by ``transaction_ref`` and merge the feed's transactions into it."""
    warehouse = scratch_warehouse(spark, data_dir)
    build_keyed_ledger(warehouse, read_extract(spark, data_dir, TRANSACTIONS))
    transactions = parse_messages(read_archived_messages(spark, data_dir), "TXN")
    merge_into_ledger(warehouse, transactions, "archive")
    return warehouse.keyed_table(KEYED_LEDGER).read().drop("msg_offset")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each base table."""
    return quality.table_counts(_base_tables(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that violate a maximum length or NOT NULL constraint."""
    return quality.constraint_violations(_base_tables(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and customer email addresses."""
    return quality.duplicate_keys(_base_tables(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing customers or accounts."""
    return quality.orphan_keys(_base_tables(spark, data_dir))


def cooldown_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retention emails sent within seven days of the previous email to the same customer."""
    return contacts.cooldown_violations(read_extract(spark, data_dir, CONTACTS))


def _base_tables(spark: SparkSession, data_dir: str) -> quality.Tables:
    return {spec: read_extract(spark, data_dir, spec) for spec in BASE_TABLES}
