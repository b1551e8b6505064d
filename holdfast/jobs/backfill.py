"""Backfill the daily score history and customer profile history tables."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from holdfast.operators.customers import customer_versions
from holdfast.operators.history import score_history
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.schemas import CUSTOMERS, TableSpec
from holdfast.sources.warehouse import Warehouse

SCORE_HISTORY = TableSpec.of(
    "score_history",
    score_day="date",
    customer_id="string",
    wire_out_30d="double",
    support_cases_30d="bigint",
    avg_sentiment="double",
    error_count_30d="bigint",
    active_days_30d="bigint",
    churn_score="double",
    risk_class="string",
)

CUSTOMER_HISTORY = TableSpec.of(
    "customer_history",
    customer_id="string",
    version_no="int",
    full_name="string",
    email="string",
    segment="string",
    join_date="date",
    risk_profile_score="double",
    valid_from="timestamp_ntz",
    valid_to="timestamp_ntz",
).keyed_by("customer_id", "version_no")


def backfill_scores(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Overwrite only the score partitions in the inclusive date range; return the full history."""
    bank = warehouse.bank(since=datetime.combine(first_day, time()) - rules.window)
    days = [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
    history = warehouse.daily_table(SCORE_HISTORY)
    history.replace_days(score_history(bank, first_day, last_day, rules), days)
    return history.read()


def write_customer_history(warehouse: Warehouse) -> DataFrame:
    """Rebuild the SCD Type 2 customer history from all stored registrations and return it."""
    history = warehouse.keyed_table(CUSTOMER_HISTORY)
    history.replace(customer_versions(warehouse.table(CUSTOMERS).read()))
    return history.read()
