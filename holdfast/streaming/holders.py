"""Account-to-customer lookup table, bucketed so that a small batch reads only part of it."""

from __future__ import annotations

from dataclasses import replace

from holdfast.operators.customers import account_holders
from holdfast.schemas import ACCOUNTS, TableSpec
from holdfast.sources.tables import KeyedTable, format_batch_name
from holdfast.sources.warehouse import Warehouse

_HOLDERS = TableSpec.of("holders", account_id="string", customer_id="string").keyed_by(
    "account_id", "customer_id"
)


def get_holders_table(warehouse: Warehouse, job_name: str) -> KeyedTable:
    """Return the job's own account holders table, rebuilding it if accounts were appended."""
    holders = warehouse.keyed_table(replace(_HOLDERS, name=f"{job_name}_holders"))
    accounts = warehouse.table(ACCOUNTS)
    batch = format_batch_name("accounts", sum(accounts.marks().values()))
    if not holders.has(batch):
        holders.replace(account_holders(accounts.read()), batch)
    return holders
