"""Maintain a ledger with one row per ``transaction_ref``, applying corrections as upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.materialize import cached
from holdfast.operators.merges import (
    count_postings_for_refs,
    latest_postings,
    ledger_changes,
    duplicate_refs,
    superseded_postings,
    with_empty_merge_metadata,
)
from holdfast.operators.relational import splittable_join, union_by_name
from holdfast.schemas import TRANSACTIONS
from holdfast.sources.warehouse import Warehouse

KEYED_LEDGER = TRANSACTIONS.extended(
    "keyed_ledger", outcome="string", msg_offset="bigint"
)
SUPERSEDED = TRANSACTIONS.extended("superseded_postings", copies="bigint")


def build_keyed_ledger(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Initialize the keyed ledger with the latest row per ref, unless it already exists.

    Only the few rows with duplicate refs are ranked. Superseded rows are written to ``SUPERSEDED``.
    """
    ledger = warehouse.keyed_table(KEYED_LEDGER)
    if ledger.exists():
        return
    with (
        cached(duplicate_refs(transactions)) as refs,
        cached(count_postings_for_refs(transactions, refs)) as duplicates_df,
    ):
        latest_df = latest_postings(duplicates_df)
        warehouse.table(SUPERSEDED).append(
            superseded_postings(duplicates_df, latest_df), "build"
        )
        unique_df = splittable_join(
            transactions, refs, ["transaction_ref"], "left_anti"
        )
        ledger.replace(with_empty_merge_metadata(unique_df.unionByName(latest_df)))


def merge_into_ledger(warehouse: Warehouse, postings: DataFrame, batch: str) -> None:
    """Upsert parsed transaction messages, keeping the row with the highest offset per ref.

    Replaced rows and stale messages are written to ``SUPERSEDED`` first. The ledger is updated
    atomically at the end, so an interrupted merge can be retried with the same batch name.
    """
    ledger = warehouse.keyed_table(KEYED_LEDGER)
    if ledger.has(batch):
        return
    with (
        cached(postings),
        cached(ledger.read(only=postings)) as existing_df,
        cached(ledger_changes(existing_df, postings)) as changes_df,
    ):
        replaced_df = existing_df.join(changes_df, "transaction_ref", "left_semi")
        unapplied_df = postings.join(existing_df, "msg_offset", "left_anti")
        candidates_df = union_by_name([replaced_df, unapplied_df]).withColumn(
            "copies", F.lit(1)
        )
        warehouse.table(SUPERSEDED).append(
            superseded_postings(candidates_df, changes_df), batch
        )
        ledger.upsert(changes_df, batch)
