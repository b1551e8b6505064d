"""The five input tables for customer scoring, and shared SQL predicates on them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.times import in_time_range
from holdfast.schemas import CASES, LOGS, TRANSACTIONS

# Matches outgoing wire transfers to another bank.
WIRE_CODE = "WIRE_OUT"
IS_WIRE = f"transaction_code = '{WIRE_CODE}'"

# Matches error logs: any non-null error code (even an empty string), regardless of event type.
IS_ERROR = "error_code IS NOT NULL"


@dataclass(frozen=True)
class Bank:
    """The customer and account tables, plus the three timestamped fact tables."""

    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame
    logs: DataFrame
    cases: DataFrame

    def during(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> Bank:
        """Return a copy with the fact tables filtered to event times in ``[start, end)``."""
        return replace(
            self,
            transactions=self.transactions.where(
                in_time_range(TRANSACTIONS.event_time, start, end)
            ),
            logs=self.logs.where(in_time_range(LOGS.event_time, start, end)),
            cases=self.cases.where(in_time_range(CASES.event_time, start, end)),
        )
