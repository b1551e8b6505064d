"""Households: customers linked transitively by shared accounts or email addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.customers import customer_ids, filter_by_customers
from holdfast.operators.graphs import connected_components
from holdfast.operators.relational import splittable_join, union_by_name

# Placeholder values entered when a customer has no email address.
PLACEHOLDER_EMAILS = ("", "none@example.com")


def customer_households(
    customers: DataFrame,
    accounts: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Return each customer's household ID (its smallest customer ID) and household size."""
    email_links = customers.selectExpr(
        "customer_id", "'email' AS kind", "lower(trim(email)) AS link"
    )
    account_links = filter_by_customers(accounts, customer_ids(customers)).selectExpr(
        "customer_id", "'account' AS kind", "account_id AS link"
    )
    links = union_by_name(
        [email_links.where(~F.col("link").isin(*placeholders)), account_links]
    )
    # Connect customers sharing a link to its smallest customer ID to avoid generating all pairs.
    link_bounds = links.groupBy("kind", "link").agg(
        F.expr("min(customer_id) AS low"), F.expr("max(customer_id) AS top")
    )
    edges = splittable_join(links, link_bounds.where("low < top"), ["kind", "link"])
    components = connected_components(
        edges.selectExpr("customer_id AS high", "low").where("low < high")
    )

    sizes = components.groupBy("low").agg(F.expr("count(*) + 1 AS size"))
    members = union_by_name(
        [
            splittable_join(components, sizes, ["low"]),
            sizes.selectExpr("*", "low AS high"),
        ]
    )
    return (
        customer_ids(customers)
        .join(members.withColumnRenamed("high", "customer_id"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(low, customer_id) AS household_id",
            "coalesce(size, 1) AS household_size",
        )
    )
