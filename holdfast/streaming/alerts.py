"""Streaming alerts for individual customers.

State is stored in tables rather than in per-key streaming state, which would cause skew by routing
all of a high-volume customer's messages to a single task.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.bank import IS_ERROR
from holdfast.functions.exact import to_cents
from holdfast.functions.times import in_time_range
from holdfast.jobs.parallel import run_in_parallel
from holdfast.operators.alerts import (
    closing_totals,
    find_first_threshold_crossings,
    running_wire_totals,
    get_high_risk_accounts,
)
from holdfast.operators.customers import join_account_holders
from holdfast.operators.events import parse_messages, parse_wires
from holdfast.operators.journeys import ERROR_LOOKBACK, with_recent_errors
from holdfast.operators.materialize import cached
from holdfast.operators.relational import splittable_join, union_by_name
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.operators.timeline import collect_days_in_range, filter_near_timestamps
from holdfast.schemas import ACCOUNTS, LOGS, TableSpec
from holdfast.sources.feed import require_offsets
from holdfast.sources.tables import AppendTable, KeyedTable
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.holders import get_holders_table
from holdfast.streaming.runner import start, window_start

WATCH_LIST = TableSpec.of(
    "watch_list", account_id="string", customer_id="string", churn_score="double"
)
HIGH_RISK_ACTIVITY = TableSpec.of(
    "high_risk_activity",
    msg_offset="bigint",
    customer_id="string",
    churn_score="double",
    transaction_ref="string",
    posting_date="timestamp_ntz",
    transaction_code="string",
    amount="double",
)

WIRE_TOTALS = TableSpec.of(
    "wire_totals", customer_id="string", wire_cents="double", alerted="boolean"
)
WIRE_ALERTS = TableSpec.of(
    "wire_alerts",
    customer_id="string",
    msg_offset="bigint",
    transaction_ref="string",
    amount="double",
    wire_total="double",
)

SEEN_ERRORS = replace(LOGS, name="seen_errors", period="day")
SEEN_WIRES = replace(
    TableSpec.of(
        "seen_wires",
        msg_offset="bigint",
        customer_id="string",
        transaction_ref="string",
        amount="double",
        posting_date="timestamp_ntz",
    ),
    event_time="posting_date",
    period="day",
)
WIRES_AFTER_ERRORS = TableSpec.of(
    "wires_after_errors",
    msg_offset="bigint",
    customer_id="string",
    transaction_ref="string",
    amount="double",
    error_count="bigint",
    last_error_at="timestamp_ntz",
).keyed_by("msg_offset", "customer_id")


def watch_high_risk_activity(
    warehouse: Warehouse,
    messages: DataFrame,
    scores: DataFrame,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Record transactions on the accounts of customers rated HIGH when the job first started."""
    watch_list = warehouse.table(WATCH_LIST)
    activity = warehouse.table(HIGH_RISK_ACTIVITY)
    watch_list.append(
        get_high_risk_accounts(warehouse.table(ACCOUNTS).read(), scores), "start"
    )

    def process_batch(transactions: DataFrame, batch: str) -> None:
        matches = splittable_join(transactions, watch_list.read(), ["account_id"])
        activity.append(matches.selectExpr(*HIGH_RISK_ACTIVITY.columns), batch)

    checkpoint = warehouse.checkpoint(HIGH_RISK_ACTIVITY.name)
    return start(parse_messages(messages, "TXN"), process_batch, checkpoint, every)


def alert_on_wire_totals(
    warehouse: Warehouse,
    messages: DataFrame,
    features: DataFrame,
    as_of: datetime,
    every: timedelta | None = None,
    rules: ScoringRules = STANDARD_RULES,
) -> StreamingQuery:
    """Alert once per customer, on the wire that takes their running total over the threshold.

    Totals are initialized from ``wire_out_30d`` in ``features``, computed at ``as_of``, and never
    expire. Wires accumulate in offset order, so ``messages`` must deliver batches in that order.
    """
    require_offsets(messages)
    totals = warehouse.keyed_table(WIRE_TOTALS)
    alerts = warehouse.table(WIRE_ALERTS)
    threshold = rules.signal("wire").threshold
    if not totals.exists():
        initial_state = {
            "wire_cents": to_cents("wire_out_30d"),
            "alerted": F.lit(False),
        }
        totals.replace(features.withColumns(initial_state).select(*WIRE_TOTALS.columns))

    def process_batch(postings: DataFrame, batch: str) -> None:
        # Totals are committed last, so a replayed batch is skipped or rerun from the same state.
        if totals.has(batch):
            return
        with (
            cached(postings),
            cached(
                _join_wires_to_holders(
                    get_holders_table(warehouse, WIRE_ALERTS.name), postings
                )
            ) as wires,
            cached(
                running_wire_totals(wires, totals.read(only=wires))
            ) as running_totals,
        ):
            alerts.append(
                find_first_threshold_crossings(running_totals, threshold).select(
                    *WIRE_ALERTS.columns
                ),
                batch,
            )
            totals.upsert(closing_totals(running_totals, threshold), batch)

    checkpoint = warehouse.checkpoint(WIRE_ALERTS.name)
    is_recent = in_time_range(
        "posting_date", window_start(checkpoint, as_of - rules.window)
    )
    return start(
        parse_wires(messages).where(is_recent), process_batch, checkpoint, every
    )


def match_errors_with_wires(
    warehouse: Warehouse,
    messages: DataFrame,
    every: timedelta | None = None,
    lookback: timedelta = ERROR_LOOKBACK,
) -> StreamingQuery:
    """Maintain a table of wires sent within ``lookback`` after the same customer's app error.

    Events can arrive out of order and arbitrarily late, so both wires and errors are persisted.
    Each batch recomputes matches for the wires near its events, reading only the affected days.
    """
    require_offsets(messages)
    wires = warehouse.table(SEEN_WIRES)
    errors = warehouse.table(SEEN_ERRORS)
    matches = warehouse.keyed_table(WIRES_AFTER_ERRORS)

    def process_batch(df: DataFrame, batch: str) -> None:
        if matches.has(batch):
            return
        holders = get_holders_table(warehouse, WIRES_AFTER_ERRORS.name)
        with (
            cached(parse_wires(df)) as postings,
            cached(_join_wires_to_holders(holders, postings)) as new_wires,
            cached(
                parse_messages(df, "LOG").where(IS_ERROR).drop("msg_offset")
            ) as new_errors,
        ):
            new_events = {wires: new_wires, errors: new_errors}
            run_in_parallel(
                warehouse.spark,
                lambda table: table.append(new_events[table], batch),
                new_events,
            )
            event_times = union_by_name(
                events_df.selectExpr("customer_id", f"{table.spec.event_time} AS at")
                for table, events_df in new_events.items()
            )
            with cached(
                _read_near_timestamps(wires, event_times, after=lookback)
            ) as nearby_wires:
                wires_df = nearby_wires.withColumnRenamed("posting_date", "at")
                errors_df = _read_near_timestamps(errors, wires_df, before=lookback)
                updates = with_recent_errors(wires_df, errors_df, lookback).where(
                    "error_count > 0"
                )
                matches.upsert(updates.select(*WIRES_AFTER_ERRORS.columns), batch)

    return start(
        messages, process_batch, warehouse.checkpoint(WIRES_AFTER_ERRORS.name), every
    )


def _read_near_timestamps(
    table: AppendTable, event_times: DataFrame, **bounds: timedelta
) -> DataFrame:
    """Read rows within the ``before`` and ``after`` bounds of the same customer's event times."""
    df = table.read_days(collect_days_in_range(event_times, **bounds))
    return filter_near_timestamps(df, table.spec.event_time, event_times, **bounds)


def _join_wires_to_holders(holders: KeyedTable, wires: DataFrame) -> DataFrame:
    """Return one row per wire and holder, reading only the accounts in the cached ``wires``."""
    return join_account_holders(wires, holders.read(only=wires)).selectExpr(
        *SEEN_WIRES.columns
    )
