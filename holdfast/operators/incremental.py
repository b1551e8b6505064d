"""Limit feature recomputation to the customers potentially affected by a change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.bank import Bank
from holdfast.operators.customers import filter_by_accounts, filter_by_customers
from holdfast.operators.relational import splittable_join, union_by_name


def affected_customers(accounts: DataFrame, added: Bank, expired: Bank) -> DataFrame:
    """Return the distinct IDs of customers with added rows or expired facts.

    New account rows are included because the holder inherits the account's earlier transactions.
    """
    changes = (added, expired)
    sources = [
        added.customers,
        added.accounts,
        filter_by_accounts(
            accounts, union_by_name(bank.transactions for bank in changes)
        ),
        *(bank.logs for bank in changes),
        *(bank.cases for bank in changes),
    ]
    return union_by_name(df.select("customer_id") for df in sources).distinct()


def filter_bank(bank: Bank, customer_ids: DataFrame, accounts: DataFrame) -> Bank:
    """Filter the bank's tables to the given customers, who hold the given accounts.

    Pass both as materialized tables so that Spark has size statistics. When they are small, such as
    after a single feed batch, Spark broadcasts them and filters the fact tables during the scan.
    """
    return Bank(
        customers=filter_by_customers(bank.customers, customer_ids),
        accounts=accounts,
        transactions=splittable_join(
            bank.transactions, accounts, ["account_id"], "left_semi"
        ),
        logs=filter_by_customers(bank.logs, customer_ids),
        cases=filter_by_customers(bank.cases, customer_ids),
    )
