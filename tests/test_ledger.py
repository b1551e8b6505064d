"""Tests for upserting corrected and redelivered transactions into the keyed ledger."""

from __future__ import annotations

from holdfast.jobs.ledger import (
    KEYED_LEDGER,
    SUPERSEDED,
    build_keyed_ledger,
    merge_into_ledger,
)
from holdfast.schemas import TRANSACTIONS
from tests.support import AS_OF, DAY, make_df, posting, run_with_crashes, values

POSTINGS = TRANSACTIONS.extended("postings", msg_offset="bigint")


def test_merge_writes_every_row_to_ledger_or_superseded_table(spark, warehouse):
    existing_rows = [
        *[posting(1.0, transaction_ref="copied")] * 3,
        posting(2.0, AS_OF, transaction_ref="corrected"),
        posting(3.0, AS_OF - DAY, transaction_ref="corrected"),
    ]
    incoming_rows = [
        posting(4.0, AS_OF - 9 * DAY, transaction_ref="corrected", msg_offset=1),
        posting(6.0, transaction_ref="new", msg_offset=3),
        posting(5.0, transaction_ref="new", msg_offset=2),
    ]

    def merge(batch_id="first"):
        build_keyed_ledger(warehouse, make_df(spark, TRANSACTIONS, existing_rows))
        merge_into_ledger(warehouse, make_df(spark, POSTINGS, incoming_rows), batch_id)

    def read_ledger():
        ledger_df = warehouse.keyed_table(KEYED_LEDGER).read()
        return values(ledger_df, "transaction_ref", "amount", "outcome")

    assert run_with_crashes(merge) >= 3
    expected = [
        ("copied", 1.0, "kept"),
        ("corrected", 4.0, "updated"),
        ("new", 6.0, "inserted"),
    ]
    assert read_ledger() == expected
    superseded = values(warehouse.table(SUPERSEDED).read(), "amount", "copies")
    assert superseded == [(1.0, 2), (2.0, 1), (3.0, 1), (5.0, 1)]
    merge("again")
    assert read_ledger() == expected
