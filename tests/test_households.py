"""Tests for household connected components on worst-case graphs: long chains and large stars."""

from __future__ import annotations

import random
from itertools import pairwise

from holdfast.operators.households import customer_households
from holdfast.schemas import ACCOUNTS, CUSTOMERS
from tests.support import account, customer, make_df, values


def test_long_randomly_ordered_chain_forms_one_household(spark):
    chain = random.Random(2).sample([f"C{i:03d}" for i in range(150)], 150)
    customers = [customer(customer_id) for customer_id in (*chain, "alone")]
    joint_accounts = [
        account(pair[0], holder) for pair in pairwise(chain) for holder in pair
    ]
    # An account holder missing from the customers table must not link households.
    unregistered_links = [
        account(chain[0], "ghost"),
        account("X", "ghost"),
        account("X", "alone"),
    ]
    households_df = customer_households(
        make_df(spark, CUSTOMERS, customers),
        make_df(spark, ACCOUNTS, joint_accounts + unregistered_links),
    )
    assert values(households_df, "household_id", "household_size") == [
        ("C000", 150)
    ] * 150 + [("alone", 1)]


def test_skewed_email_does_not_cause_pairwise_join_explosion(spark):
    customers_df = spark.range(150_000).selectExpr(
        "format_string('C%06d', id) AS customer_id",
        "if(id % 3 = 0, ' Branch@example.com', concat(id, '@example.com')) AS email",
    )
    sizes_df = (
        customer_households(customers_df, make_df(spark, ACCOUNTS))
        .groupBy("household_size")
        .count()
    )
    assert values(sizes_df, "household_size", "count") == [
        (1, 100_000),
        (50_000, 50_000),
    ]
